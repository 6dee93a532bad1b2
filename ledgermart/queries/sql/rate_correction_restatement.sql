WITH corrected AS (FROM {load_exchange_rates})
SELECT account_rk,
       count(*) FILTER (o.debet_amount_rub <> n.debet_amount_rub OR o.credit_amount_rub <> n.credit_amount_rub)
           AS changed_days,
       arg_max_null(o.balance_out_rub, on_date) AS balance_rub_before,
       arg_max_null(n.balance_out_rub, on_date) AS balance_rub_after,
       balance_rub_after - balance_rub_before AS difference
FROM {rouble_days} o
JOIN (WITH md_exchange_rate_d AS MATERIALIZED (FROM corrected) FROM {rouble_days}) n USING (on_date, account_rk)
GROUP BY account_rk
HAVING changed_days > 0 OR difference <> 0
