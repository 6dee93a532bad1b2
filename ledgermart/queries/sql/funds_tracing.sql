-- Every account and day that ends a chain, with the fewest postings that lead there.
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT DISTINCT oper_date, debet_account_rk AS payer, credit_account_rk AS payee
    FROM ft_posting_f WHERE debet_amount > 0
), chain_ends(account_rk, oper_date, hops) USING KEY (account_rk, oper_date) AS (
    SELECT DISTINCT payee, oper_date, 1::BIGINT
    FROM moves WHERE payer NOT IN (SELECT account_rk FROM md_account_d)
    UNION ALL
    SELECT DISTINCT m.payee, m.oper_date, e.hops + 1
    FROM chain_ends e
    JOIN moves m ON m.payer = e.account_rk AND m.oper_date >= e.oper_date
    ANTI JOIN recurring.chain_ends seen ON seen.account_rk = m.payee AND seen.oper_date = m.oper_date
)
SELECT account_rk, min(oper_date) AS first_reached_on, min(hops) AS min_hops
FROM chain_ends SEMI JOIN md_account_d USING (account_rk)
GROUP BY account_rk
