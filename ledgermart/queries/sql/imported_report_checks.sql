WITH records AS MATERIALIZED (
    SELECT file_name, from_date, to_date, ledger_account, characteristic,
           ifnull(COLUMNS('^(balance|turn)_.*'), 0) AS '\0'
    FROM {imported_records}
), checked AS (
    SELECT file_name, from_date, ledger_account, characteristic,
           unnest(['split', 'roll_forward', 'continuity']) AS check_name,
           unnest([
               greatest(abs(balance_in_rub + balance_in_val - balance_in_total),
                        abs(turn_deb_rub + turn_deb_val - turn_deb_total),
                        abs(turn_cre_rub + turn_cre_val - turn_cre_total),
                        abs(balance_out_rub + balance_out_val - balance_out_total)),
               balance_out_total - balance_in_total
                   - CASE characteristic WHEN 'А' THEN 1 WHEN 'П' THEN -1 END * (turn_deb_total - turn_cre_total),
               balance_in_total - (
                   SELECT max(p.balance_out_total) FROM records p
                   WHERE p.file_name = r.file_name AND p.ledger_account = r.ledger_account
                       AND p.characteristic = r.characteristic AND p.to_date + 1 = r.from_date)
           ]) AS difference
    FROM records r
)
SELECT * FROM checked WHERE abs(difference) > 0.000001
