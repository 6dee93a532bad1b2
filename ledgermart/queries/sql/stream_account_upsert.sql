SELECT * EXCLUDE (source, delivery, is_final), try_cast(delivery AS DATE) AS delivered_on
FROM {account_states}
WHERE source = 'dated' AND is_final
