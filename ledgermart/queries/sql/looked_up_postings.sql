-- Each posting with what is in force for its debit leg (`d`) and its credit leg (`c`).
WITH days AS MATERIALIZED (FROM {account_days})
SELECT p.*, d, c
FROM ft_posting_f p
JOIN days d ON d.oper_date = p.oper_date AND d.account_rk = p.debet_account_rk
JOIN days c ON c.oper_date = p.oper_date AND c.account_rk = p.credit_account_rk
