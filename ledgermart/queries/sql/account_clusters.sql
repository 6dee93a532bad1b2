WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT account_rk, other_account_rk FROM {posting_legs}),
reach(account_rk, root) AS (
    SELECT account_rk, account_rk FROM links GROUP BY account_rk HAVING account_rk <= min(other_account_rk)
    UNION
    SELECT other_account_rk, root FROM reach JOIN links USING (account_rk) WHERE root < other_account_rk
), members AS (
    SELECT account_rk, min(root) AS cluster_id FROM reach GROUP BY account_rk
), debits AS (
    SELECT debet_account_rk AS account_rk, count(*) AS postings FROM ft_posting_f GROUP BY ALL
)
SELECT account_rk, cluster_id, count(*) OVER whole AS cluster_accounts,
       (sum(postings) OVER whole)::BIGINT AS cluster_postings
FROM members LEFT JOIN debits USING (account_rk)
WINDOW whole AS (PARTITION BY cluster_id)
