-- The loaded tables take the names of the stored ones, so the trial balance reads them instead.
WITH new_postings AS (SELECT *, NULL AS received_at FROM {posting_states} WHERE source = 'file' AND is_final),
     new_balances AS (FROM {balance_states} WHERE source = 'file' AND is_final),
     new_accounts AS (FROM {account_states} WHERE source = 'file' AND is_final),
     new_rates AS (FROM {rate_states} WHERE source = 'file' AND is_final),
     new_chart AS (FROM {chart_states} WHERE source = 'file' AND is_final)
SELECT * REPLACE (
    nullif(chapter, '') AS chapter, nullif(ledger_account, '') AS ledger_account,
    nullif(characteristic, '') AS characteristic
)
FROM (
    WITH ft_posting_f AS MATERIALIZED (FROM new_postings), ft_balance_f AS MATERIALIZED (FROM new_balances),
         md_account_d AS MATERIALIZED (FROM new_accounts), md_exchange_rate_d AS MATERIALIZED (FROM new_rates),
         md_ledger_account_s AS MATERIALIZED (FROM new_chart)
    FROM {trial_balance}
)
