WITH valued AS (
    SELECT *, ifnull(amount_rub, 0) AS value FROM {posting_legs_enriched}
    WHERE leg = 'debit' AND account_rk <> other_account_rk
)
SELECT date_trunc('month', oper_date)::DATE AS month_start, least(account_rk, other_account_rk) AS low_account_rk,
       greatest(account_rk, other_account_rk) AS high_account_rk, count(*) AS postings,
       sum(if(account_rk < other_account_rk, value, 0)) AS low_to_high_rub,
       sum(if(account_rk > other_account_rk, value, 0)) AS high_to_low_rub,
       sum(if(account_rk < other_account_rk, value, -value)) AS net_rub
FROM valued
GROUP BY ALL
