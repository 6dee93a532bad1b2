SELECT * EXCLUDE (source, delivery, is_final) FROM {rate_states} WHERE source = 'dated' AND is_final
