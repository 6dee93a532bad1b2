SELECT on_date, account_rk, s.balance_out AS reported, b.balance_out AS computed,
       reported - computed AS difference,
       CASE WHEN b.account_rk IS NULL THEN 'unknown_account' WHEN difference IS NULL THEN 'not_comparable'
            WHEN difference = 0 THEN 'match' ELSE 'break' END AS status
FROM ft_balance_f s LEFT JOIN {quarter_balances} b USING (on_date, account_rk)
WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
