WITH months(month_start) AS (
    VALUES (DATE '2018-01-01'), (DATE '2018-02-01'), (DATE '2018-03-01')
), members AS (
    SELECT month_start, account_rk, account_number[:5] AS ledger_account, char_type AS characteristic
    FROM months
    JOIN md_account_d ON data_actual_date <= last_day(month_start) AND month_start <= data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY month_start, account_rk ORDER BY data_actual_date DESC) = 1
), changes AS (
    SELECT greatest(own.month_start, next_to.month_start) AS month_start, own.account_rk,
           own.ledger_account, own.characteristic, own.month_start > next_to.month_start AS arrives,
           other.account_rk IS NOT NULL AS moves
    FROM members own
    JOIN months next_to ON abs(month(own.month_start) - month(next_to.month_start)) = 1
    LEFT JOIN members other ON other.account_rk = own.account_rk AND other.month_start = next_to.month_start
    WHERE other.ledger_account IS DISTINCT FROM own.ledger_account
       OR other.characteristic IS DISTINCT FROM own.characteristic
), explained AS (
    SELECT month_start, ledger_account, characteristic, count(*) AS accounts,
           ifnull(sum(balance_out_rub) FILTER (arrives AND NOT moves), 0) AS opened,
           ifnull(sum(balance_out_rub) FILTER (arrives AND moves), 0) AS moved_in,
           ifnull(sum(balance_out_rub) FILTER (NOT arrives AND moves), 0) AS moved_out,
           ifnull(sum(balance_out_rub) FILTER (NOT arrives AND NOT moves), 0) AS closed
    FROM changes JOIN {quarter_balances} USING (account_rk)
    WHERE on_date = month_start - 1
    GROUP BY ALL
), reports AS MATERIALIZED (FROM {quarter_backfill})
SELECT month_start, e.ledger_account, e.characteristic, accounts,
       ifnull(earlier.balance_out_total, 0) AS closed_with, opened, moved_in, moved_out, closed,
       ifnull(later.balance_in_total, 0) AS opens_with
FROM explained e
LEFT JOIN reports earlier ON earlier.to_date = month_start - 1
    AND earlier.ledger_account = e.ledger_account AND earlier.characteristic = e.characteristic
LEFT JOIN reports later ON later.from_date = month_start
    AND later.ledger_account = e.ledger_account AND later.characteristic = e.characteristic
