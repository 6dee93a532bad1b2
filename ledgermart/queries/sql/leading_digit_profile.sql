WITH debits AS (
    SELECT account_number[:5] AS ledger_account, regexp_extract(amount::VARCHAR, '[1-9]') AS first_digit
    FROM {posting_legs_enriched}
    WHERE leg = 'debit' AND amount <> 0
)
SELECT ledger_account, digit, count(*) FILTER (first_digit = digit::VARCHAR) AS postings,
       postings / count(*) AS share, round(chance, 6) AS expected_share,
       round((postings - count(*) * chance) / sqrt(count(*) * chance * (1 - chance)), 3) + 0 AS z_score
FROM (
    SELECT *, log10(digit + 1) - log10(digit) AS chance
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM debits)
)
GROUP BY ledger_account, digit, chance
