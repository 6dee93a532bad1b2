WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY debet_account_rk, credit_account_rk, debet_amount, credit_amount ORDER BY oper_date
    ) AS pair_no
    FROM ft_posting_f
    WHERE debet_amount > 0 AND credit_amount > 0
)
SELECT a.debet_account_rk AS low_account_rk, a.credit_account_rk AS high_account_rk,
       a.debet_amount AS low_amount, a.credit_amount AS high_amount, a.pair_no,
       a.oper_date AS low_debited_on, b.oper_date AS low_credited_on, abs(a.oper_date - b.oper_date) AS days_apart
FROM numbered a
JOIN numbered b ON a.debet_account_rk = b.credit_account_rk AND a.credit_account_rk = b.debet_account_rk
    AND a.debet_amount = b.credit_amount AND a.credit_amount = b.debet_amount AND a.pair_no = b.pair_no
WHERE a.debet_account_rk < a.credit_account_rk
