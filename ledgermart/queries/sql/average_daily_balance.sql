-- Means are rounded in whole units of the eighth place, since decimal division is not exact.
WITH months AS (
    SELECT date_trunc('month', on_date)::DATE AS month_start, account_rk, count(balance_out) AS n,
           (sum(balance_out) * 100000000)::HUGEINT AS units, (sum(balance_out_rub) * 100000000)::HUGEINT AS units_rub,
           min(balance_out) AS min_balance, max(balance_out) AS max_balance,
           first(on_date ORDER BY balance_out, on_date) FILTER (balance_out IS NOT NULL) AS min_date
    FROM {quarter_balances}
    WHERE year(on_date) = 2018
    GROUP BY ALL
)
SELECT month_start, account_rk, n AS days_counted,
       (sign(units) * ((2 * abs(units) + n) // (2 * n)))::DECIMAL(23, 0) * 0.00000001 AS avg_balance,
       (sign(units_rub) * ((2 * abs(units_rub) + n) // (2 * n)))::DECIMAL(23, 0) * 0.00000001 AS avg_balance_rub,
       min_balance, max_balance, min_date
FROM months
