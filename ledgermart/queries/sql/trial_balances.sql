-- The three months of the quarter, and the month that is reported on 31 March.
WITH periods(from_date, to_date) AS (
    VALUES (DATE '2018-01-01', DATE '2018-01-31'), (DATE '2018-02-01', DATE '2018-02-28'),
           (DATE '2018-03-01', DATE '2018-03-31'), (DATE '2018-02-28', DATE '2018-03-30')
), members AS (
    SELECT from_date, to_date, account_rk, account_number[:5] AS ledger_account,
           char_type AS characteristic, currency_code IN ('810', '643') AS rub
    FROM periods JOIN md_account_d ON data_actual_date <= to_date AND from_date <= data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY to_date, account_rk ORDER BY data_actual_date DESC) = 1
), chapters AS (
    SELECT to_date, ledger_account AS number, chapter
    FROM periods JOIN md_ledger_account_s ON start_date <= to_date AND from_date <= end_date
    QUALIFY row_number() OVER (PARTITION BY to_date, ledger_account ORDER BY start_date DESC) = 1
), days AS (
    SELECT members.*,
           if(regexp_full_match(ledger_account, '[0-9]+'), try_cast(ledger_account AS BIGINT), NULL) AS number,
           (on_date < from_date)::INTEGER * ifnull(balance_out_rub, 0) AS opening,
           (on_date >= from_date)::INTEGER * ifnull(debet_amount_rub, 0) AS debit,
           (on_date >= from_date)::INTEGER * ifnull(credit_amount_rub, 0) AS credit,
           (on_date = to_date)::INTEGER * ifnull(balance_out_rub, 0) AS closing
    FROM members
    JOIN {quarter_balances} USING (account_rk)
    LEFT JOIN {account_turnover} USING (account_rk, on_date)
    WHERE on_date BETWEEN from_date - 1 AND to_date
)
SELECT from_date, to_date, chapter, ledger_account, characteristic,
       sum(if(rub, opening, 0)) AS balance_in_rub, sum(if(rub, 0, opening)) AS balance_in_val,
       sum(opening) AS balance_in_total,
       sum(if(rub, debit, 0)) AS turn_deb_rub, sum(if(rub, 0, debit)) AS turn_deb_val,
       sum(debit) AS turn_deb_total,
       sum(if(rub, credit, 0)) AS turn_cre_rub, sum(if(rub, 0, credit)) AS turn_cre_val,
       sum(credit) AS turn_cre_total,
       sum(if(rub, closing, 0)) AS balance_out_rub, sum(if(rub, 0, closing)) AS balance_out_val,
       sum(closing) AS balance_out_total
FROM days LEFT JOIN chapters USING (to_date, number)
GROUP BY ALL
