-- Every known account from the opening date to the quarter's end, one day after another.
WITH RECURSIVE sides AS (
    SELECT account_rk, on_date, currency_rk, CASE char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END AS sign
    FROM (SELECT *, DATE '2018-01-01' + unnest(range(90))::INTEGER AS on_date FROM md_account_d)
    QUALIFY row_number() OVER (
        PARTITION BY account_rk, on_date ORDER BY data_actual_date > on_date, abs(data_actual_date - on_date)
    ) = 1
), moves AS MATERIALIZED (
    SELECT sides.*, sign * ifnull(debet_amount - credit_amount, 0) AS change,
           sign * ifnull(debet_amount_rub - credit_amount_rub, 0) AS change_rub
    FROM sides LEFT JOIN {account_turnover} USING (account_rk, on_date)
), rolled AS (
    SELECT DATE '2017-12-31' AS on_date, account_rk, balance_out, balance_out_rub,
           NULL::INTEGER AS sign, NULL::BIGINT AS currency_rk
    FROM (SELECT DISTINCT account_rk FROM md_account_d) LEFT JOIN {opening_balance} USING (account_rk)
    UNION ALL
    SELECT m.on_date, m.account_rk, ifnull(r.balance_out, 0) + m.change,
           ifnull(r.balance_out_rub, 0) + m.change_rub, m.sign, m.currency_rk
    FROM rolled r JOIN moves m ON m.account_rk = r.account_rk AND m.on_date = r.on_date + 1
)
SELECT * FROM rolled
