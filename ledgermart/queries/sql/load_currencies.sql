SELECT v[1]::BIGINT AS currency_rk, v[2]::DATE AS data_actual_date, v[3]::DATE AS data_actual_end_date,
       v[4] AS currency_code, v[5] AS code_iso_char
FROM {typed_records}
WHERE feed = 'md_currency_d' AND passes
QUALIFY delivery = max(delivery) OVER (PARTITION BY key)
