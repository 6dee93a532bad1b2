-- Typed rows in the order in which they apply: first the stored ones, then the good deliveries.
WITH stored AS (
    SELECT 'ft_balance_f' AS feed, list_value(*COLUMNS(*)) AS v FROM (SELECT COLUMNS(*)::VARCHAR FROM ft_balance_f)
    UNION ALL SELECT 'ft_posting_f', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM ft_posting_f)
    UNION ALL SELECT 'md_account_d', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM md_account_d)
    UNION ALL SELECT 'md_exchange_rate_d', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM md_exchange_rate_d)
    UNION ALL SELECT 'md_ledger_account_s', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM md_ledger_account_s)
)
SELECT unnest(['dated', 'file']) AS source, feed, '' AS delivery, v FROM stored
UNION ALL
SELECT source, feed, if(source = 'file', 'inbox', delivery), v
FROM {typed_records}
WHERE if(source = 'file', all_pass, passes)
