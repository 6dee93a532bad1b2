SELECT * EXCLUDE (source, delivery, is_final) FROM {chart_states} WHERE source = 'dated' AND is_final
