SELECT on_date, currency_rk, count(*) AS accounts, sum(if(sign = 1, balance_out, 0)) AS assets,
       sum(if(sign = -1, balance_out, 0)) AS liabilities, assets - liabilities AS open_position
FROM {quarter_balances}
WHERE sign IS NOT NULL
GROUP BY on_date, currency_rk
