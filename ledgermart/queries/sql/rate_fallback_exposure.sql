SELECT on_date, currency_rk,
       CASE WHEN account_number IS NULL THEN 'no_account' WHEN rate_date IS NULL THEN 'no_rate'
            ELSE 'null_rate' END AS reason,
       count(*) AS accounts, sum(debet_amount) AS debet_amount, sum(credit_amount) AS credit_amount
FROM {account_turnover} t JOIN {account_days} d ON d.oper_date = t.on_date AND d.account_rk = t.account_rk
WHERE quote IS NULL AND ifnull(currency_code, '') NOT IN ('810', '643')
GROUP BY ALL
