WITH counts AS (
    SELECT oper_date, count(*) AS postings,
           count(*) - count(debet_amount + credit_amount) AS missing_amount,
           count(*) FILTER (debet_account_rk = credit_account_rk) AS same_account,
           count(*) FILTER (d.currency_rk = c.currency_rk AND debet_amount <> credit_amount) AS unequal_legs
    FROM {looked_up_postings}
    GROUP BY oper_date
), totals AS (
    SELECT on_date AS oper_date, sum(debet_amount_rub) AS debet_rub, sum(credit_amount_rub) AS credit_rub
    FROM {account_turnover}
    GROUP BY on_date
)
SELECT *, debet_rub - credit_rub AS difference FROM counts JOIN totals USING (oper_date)
