SELECT on_date, account_rk, balance_out, balance_out_rub
FROM {quarter_balances}
WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
