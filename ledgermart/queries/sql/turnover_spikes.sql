WITH days AS MATERIALIZED (FROM {account_turnover} WHERE debet_amount_rub > 0)
SELECT d.on_date, d.account_rk, d.debet_amount_rub, count(*) AS prior_days,
       sum(h.debet_amount_rub) AS prior_sum_rub,
       (d.debet_amount_rub * prior_days)::DOUBLE / prior_sum_rub::DOUBLE AS times_usual
FROM days d JOIN days h ON h.account_rk = d.account_rk AND d.on_date - h.on_date BETWEEN 1 AND 30
GROUP BY d.on_date, d.account_rk, d.debet_amount_rub
HAVING prior_days >= 5 AND d.debet_amount_rub * prior_days > 10 * prior_sum_rub
