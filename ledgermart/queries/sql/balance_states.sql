SELECT source, delivery, v[1]::DATE AS on_date, v[2]::BIGINT AS account_rk, v[3]::BIGINT AS currency_rk,
       v[4]::DECIMAL(23, 8) AS balance_out,
       delivery = max(delivery) OVER (PARTITION BY source, v[1], v[2]) AS is_final
FROM {loadable_records}
WHERE feed = 'ft_balance_f'
