SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS copies,
       count(DISTINCT received_at) AS arrivals, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, sum(debet_amount) - max(debet_amount) AS excess_debet
FROM ft_posting_f
GROUP BY ALL
HAVING count(*) > 1
