SELECT date_trunc('month', oper_date)::DATE AS month_start, d.account_number[:5] AS debet_ledger,
       c.account_number[:5] AS credit_ledger, count(*) AS postings,
       ifnull(sum(round(debet_amount * d.rate, 8)), 0) AS debet_rub,
       ifnull(sum(round(credit_amount * c.rate, 8)), 0) AS credit_rub
FROM {looked_up_postings}
GROUP BY ALL
