WITH days AS (
    SELECT currency_rk, DATE '2017-12-31' + unnest(range(91))::INTEGER AS on_date
    FROM (SELECT currency_rk FROM md_exchange_rate_d UNION SELECT currency_rk FROM md_account_d)
)
SELECT d.currency_rk, d.on_date,
       count(r.currency_rk) OVER (PARTITION BY d.currency_rk, d.on_date) AS covering,
       CASE WHEN r.currency_rk IS NULL THEN 'missing'
            WHEN r.reduced_cource IS NULL THEN 'null_rate' ELSE 'quoted' END AS status,
       ifnull(r.reduced_cource, 1) AS rate, r.data_actual_date AS rate_date
FROM days d
LEFT JOIN {rate_intervals} r ON r.currency_rk = d.currency_rk
    AND r.data_actual_date <= d.on_date AND d.on_date <= r.last_day
QUALIFY row_number() OVER (PARTITION BY d.currency_rk, d.on_date ORDER BY r.data_actual_date DESC) = 1
