SELECT * EXCLUDE (source, delivery, is_final) FROM {posting_states} WHERE source = 'dated' AND is_final
