WITH days AS (
    SELECT *, on_date - (row_number() OVER (PARTITION BY account_rk ORDER BY on_date))::INTEGER AS spell
    FROM {quarter_balances}
    WHERE year(on_date) = 2018 AND balance_out < 0
)
SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, count(*) AS day_count,
       min(balance_out) AS lowest_balance, first(on_date ORDER BY balance_out, on_date) AS lowest_date,
       max(on_date) = DATE '2018-03-31' AS still_open
FROM days
GROUP BY account_rk, spell
