SELECT on_date, account_rk, ifnull(debet_amount_rub, 0) AS debet_amount_rub,
       ifnull(credit_amount_rub, 0) AS credit_amount_rub, balance_out, balance_out_rub
FROM {quarter_balances} LEFT JOIN {account_turnover} USING (on_date, account_rk)
WHERE on_date = DATE '2018-02-01'
