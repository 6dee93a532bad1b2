SELECT * EXCLUDE (source, delivery, is_final) FROM {account_states} WHERE source = 'dated' AND is_final
