WITH legs AS (
    SELECT l.*, (
        SELECT CASE WHEN count(*) = 0 THEN 'unknown'
                    WHEN bool_and(l.oper_date < v.data_actual_date) THEN 'not_yet_open'
                    WHEN bool_and(l.oper_date > v.data_actual_end_date) THEN 'closed' ELSE 'gap' END
        FROM md_account_d v WHERE v.account_rk = l.account_rk
    ) AS reason
    FROM {posting_legs_enriched} l
    WHERE account_number IS NULL
)
SELECT account_rk, reason, count(*) AS legs, min(oper_date) AS first_date, max(oper_date) AS last_date,
       ifnull(sum(amount) FILTER (leg = 'debit'), 0) AS debet_amount,
       ifnull(sum(amount) FILTER (leg = 'credit'), 0) AS credit_amount
FROM legs
GROUP BY ALL
