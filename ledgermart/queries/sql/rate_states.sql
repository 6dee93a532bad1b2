SELECT source, delivery, v[1]::DATE AS data_actual_date, v[2]::DATE AS data_actual_end_date,
       v[3]::BIGINT AS currency_rk, v[4]::DECIMAL(23, 8) AS reduced_cource, v[5] AS code_iso_num,
       row_number() OVER (
           PARTITION BY source, v[1], v[3]
           ORDER BY delivery DESC, v[2] DESC NULLS FIRST, v[4]::DECIMAL(23, 8) DESC NULLS LAST, v[5] DESC NULLS LAST
       ) = 1 AS is_final
FROM {loadable_records}
WHERE feed = 'md_exchange_rate_d'
