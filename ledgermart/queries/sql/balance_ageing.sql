WITH covered AS (
    SELECT account_rk, balance_out,
           least(balance_out, ifnull(sum(increase) FILTER (age BETWEEN 0 AND 7), 0)) AS within_7,
           least(balance_out, ifnull(sum(increase) FILTER (age BETWEEN 0 AND 30), 0)) AS within_30,
           least(balance_out, ifnull(sum(increase) FILTER (age BETWEEN 0 AND 89), 0)) AS within_89
    FROM (
        SELECT account_rk, balance_out, b.on_date - t.on_date AS age,
               greatest(if(sign = 1, debet_amount, credit_amount), 0) AS increase
        FROM {quarter_balances} b LEFT JOIN {account_turnover} t USING (account_rk)
        WHERE b.on_date = DATE '2018-03-31' AND balance_out > 0
    )
    GROUP BY account_rk, balance_out
)
SELECT account_rk, balance_out, within_7 AS age_0_7, within_30 - within_7 AS age_8_30,
       within_89 - within_30 AS age_31_89, balance_out - within_89 AS older
FROM covered
