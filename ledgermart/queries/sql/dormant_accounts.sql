WITH accounts AS (
    SELECT account_rk, min(data_actual_date) AS opened_on,
           arg_max(account_number[:5], data_actual_date)
               FILTER (DATE '2018-03-31' BETWEEN data_actual_date AND data_actual_end_date) AS ledger_account
    FROM md_account_d
    GROUP BY account_rk
), activity AS (
    SELECT account_rk, max(oper_date) AS last_activity
    FROM {posting_legs} WHERE oper_date <= DATE '2018-03-31' GROUP BY account_rk
)
SELECT account_rk, ledger_account, opened_on, last_activity, on_date - last_activity AS idle_days, balance_out_rub
FROM accounts JOIN {quarter_balances} USING (account_rk) LEFT JOIN activity USING (account_rk)
WHERE on_date = DATE '2018-03-31' AND ledger_account IS NOT NULL
    AND ifnull(last_activity < DATE '2018-01-31', true)
