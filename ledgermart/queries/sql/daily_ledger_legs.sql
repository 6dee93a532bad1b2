-- The exact counts that the volume forecast learns from and is judged by.
SELECT account_number[:5] AS ledger_account, oper_date, count(*) AS legs
FROM {posting_legs_enriched}
WHERE account_number IS NOT NULL
GROUP BY ALL
