WITH steps AS (
    SELECT oper_date, debet_account_rk AS payer, credit_account_rk AS payee, count(*) AS n
    FROM ft_posting_f
    WHERE debet_amount > 0 AND debet_account_rk <> credit_account_rk
    GROUP BY ALL
)
SELECT a.oper_date, a.payer AS account_a, b.payer AS account_b, c.payer AS account_c,
       a.n + b.n + c.n AS postings, least(a.n, b.n, c.n) AS rounds
FROM steps a
JOIN steps b ON b.oper_date = a.oper_date AND b.payer = a.payee
JOIN steps c ON c.oper_date = a.oper_date AND c.payer = b.payee AND c.payee = a.payer
WHERE a.payer < b.payer AND a.payer < c.payer
