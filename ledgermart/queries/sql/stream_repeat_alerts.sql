SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER (
    PARTITION BY oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount ORDER BY received_at
)) AS gap_us
FROM ft_posting_f
QUALIFY gap_us <= 3600000000
