WITH laid_out AS (
    SELECT on_date, account_rk, debet_amount_rub,
           sum(debet_amount_rub) OVER (ORDER BY on_date, account_rk) AS cumulative_rub,
           (floor(cumulative_rub)::HUGEINT + 500000) // 1000000 AS points
    FROM {account_turnover}
    WHERE debet_amount_rub > 0
)
SELECT * EXCLUDE points, (points - lag(points, 1, 0) OVER (ORDER BY on_date, account_rk))::BIGINT AS hits
FROM laid_out
QUALIFY hits > 0
