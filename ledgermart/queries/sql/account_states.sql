SELECT source, delivery, v[1]::DATE AS data_actual_date, v[2]::DATE AS data_actual_end_date,
       v[3]::BIGINT AS account_rk, v[4] AS account_number, v[5] AS char_type, v[6]::BIGINT AS currency_rk,
       v[7] AS currency_code, delivery = max(delivery) OVER (PARTITION BY source, v[1], v[3]) AS is_final
FROM {loadable_records}
WHERE feed = 'md_account_d'
