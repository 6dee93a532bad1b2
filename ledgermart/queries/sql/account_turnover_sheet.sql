WITH days AS (
    SELECT *, lag(balance_out) OVER history AS opening, lag(balance_out_rub) OVER history AS opening_rub
    FROM {quarter_balances} LEFT JOIN {account_turnover} USING (on_date, account_rk)
    WINDOW history AS (PARTITION BY account_rk ORDER BY on_date)
)
SELECT date_trunc('month', on_date)::DATE AS month_start, account_rk, count(debet_amount) AS active_days,
       arg_min(ifnull(opening, 0), on_date) AS balance_in, ifnull(sum(debet_amount), 0) AS debet_amount,
       ifnull(sum(credit_amount), 0) AS credit_amount, arg_max(ifnull(balance_out, 0), on_date) AS balance_out,
       arg_min(ifnull(opening_rub, 0), on_date) AS balance_in_rub,
       ifnull(sum(debet_amount_rub), 0) AS debet_amount_rub, ifnull(sum(credit_amount_rub), 0) AS credit_amount_rub,
       arg_max(ifnull(balance_out_rub, 0), on_date) AS balance_out_rub
FROM days
WHERE year(on_date) = 2018
GROUP BY ALL
