SELECT on_date, account_rk, debet_amount_rub, credit_amount_rub, balance_out_rub
FROM {quarter_balances} LEFT JOIN {account_turnover} USING (on_date, account_rk)
WHERE year(on_date) = 2018
