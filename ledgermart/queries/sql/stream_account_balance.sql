SELECT b.account_rk, balance_out, balance_out_rub, count(oper_date) AS legs, max(oper_date) AS last_oper_date
FROM {quarter_balances} b
LEFT JOIN {posting_legs} l ON l.account_rk = b.account_rk AND oper_date BETWEEN DATE '2018-01-01' AND on_date
WHERE on_date = DATE '2018-03-31'
GROUP BY ALL
