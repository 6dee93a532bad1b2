WITH sums AS (
    SELECT date_trunc('month', on_date)::DATE AS month_start, account_number[:5] AS ledger_account,
           t.account_rk, sum(debet_amount_rub + credit_amount_rub) AS turnover_rub
    FROM {account_turnover} t JOIN {account_days} d ON d.oper_date = t.on_date AND d.account_rk = t.account_rk
    GROUP BY ALL
    HAVING turnover_rub > 0
)
SELECT month_start, ledger_account, row_number() OVER (ledger ORDER BY turnover_rub DESC, account_rk) AS place,
       account_rk, turnover_rub, turnover_rub::DOUBLE / (sum(turnover_rub) OVER ledger)::DOUBLE AS share
FROM sums
WINDOW ledger AS (PARTITION BY month_start, ledger_account)
QUALIFY place <= 10
