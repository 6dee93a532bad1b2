WITH accounts AS (
    SELECT account_rk, account_number[:5] AS ledger_account, char_type
    FROM md_account_d
    WHERE data_actual_date <= DATE '2018-01-31' AND data_actual_end_date >= DATE '2018-01-01'
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY account_rk)
), chart AS (
    FROM md_ledger_account_s
    WHERE start_date <= DATE '2018-01-31' AND end_date >= DATE '2018-01-01'
    QUALIFY start_date = max(start_date) OVER (PARTITION BY ledger_account)
)
SELECT a.*, c.ledger_account IS NOT NULL AS matched, chapter, section_number, ledger1_account,
       ledger_account_name, characteristic, ifnull(characteristic <> char_type, false) AS side_differs
FROM accounts a
LEFT JOIN chart c
    ON c.ledger_account = try_cast(regexp_extract(a.ledger_account, '^[0-9]+$') AS BIGINT)
