WITH new_accounts AS (FROM {load_accounts}), new_rates AS (FROM {load_exchange_rates}),
stored AS MATERIALIZED (FROM {account_turnover}), fresh AS MATERIALIZED (
    WITH md_account_d AS MATERIALIZED (FROM new_accounts), md_exchange_rate_d AS MATERIALIZED (FROM new_rates)
    FROM {account_turnover}
), differing AS (
    SELECT *, 1 AS sign FROM (FROM fresh EXCEPT FROM stored)
    UNION ALL
    SELECT *, -1 FROM (FROM stored EXCEPT FROM fresh)
)
SELECT on_date, count(DISTINCT account_rk) AS accounts,
       sum(sign * debet_amount_rub) AS debet_change_rub, sum(sign * credit_amount_rub) AS credit_change_rub
FROM differing
WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
GROUP BY on_date
