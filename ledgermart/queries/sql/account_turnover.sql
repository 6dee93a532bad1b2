WITH sums AS (
    SELECT oper_date, account_rk,
           ifnull(sum(amount) FILTER (leg = 'credit'), 0)::DECIMAL(23, 8) AS credit_amount,
           ifnull(sum(amount) FILTER (leg = 'debit'), 0)::DECIMAL(23, 8) AS debet_amount
    FROM {posting_legs}
    GROUP BY ALL
)
SELECT oper_date AS on_date, account_rk,
       credit_amount, round(credit_amount * rate, 8)::DECIMAL(23, 8) AS credit_amount_rub,
       debet_amount, round(debet_amount * rate, 8)::DECIMAL(23, 8) AS debet_amount_rub
FROM sums JOIN {account_days} USING (oper_date, account_rk)
