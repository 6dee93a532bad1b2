SELECT 'ft_balance_f' AS feed, delivered_on, list_value(*COLUMNS(* EXCLUDE delivered_on)) AS texts
FROM raw_ft_balance_f
UNION ALL
SELECT 'ft_posting_f', delivered_on, list_value(*COLUMNS(* EXCLUDE delivered_on)) FROM raw_ft_posting_f
UNION ALL
SELECT 'md_account_d', delivered_on, list_value(*COLUMNS(* EXCLUDE delivered_on)) FROM raw_md_account_d
UNION ALL
SELECT 'md_exchange_rate_d', delivered_on, list_value(*COLUMNS(* EXCLUDE delivered_on))
FROM raw_md_exchange_rate_d
UNION ALL
SELECT 'md_ledger_account_s', delivered_on, list_value(*COLUMNS(* EXCLUDE delivered_on))
FROM raw_md_ledger_account_s
