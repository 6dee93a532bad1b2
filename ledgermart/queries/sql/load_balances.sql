SELECT * EXCLUDE (source, delivery, is_final) FROM {balance_states} WHERE source = 'dated' AND is_final
