SELECT *
FROM {account_turnover}
JOIN (SELECT oper_date AS on_date, account_rk, count(*) AS legs FROM {posting_legs} GROUP BY ALL)
    USING (on_date, account_rk)
