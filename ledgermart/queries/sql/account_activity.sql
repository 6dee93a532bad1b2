-- The exact counts that accounts are segmented by.
SELECT account_rk, count(*) FILTER (leg = 'debit') AS debet_legs,
       count(*) FILTER (leg = 'credit') AS credit_legs, count(DISTINCT oper_date) AS active_days,
       count(DISTINCT other_account_rk) AS partners
FROM {posting_legs}
GROUP BY ALL
