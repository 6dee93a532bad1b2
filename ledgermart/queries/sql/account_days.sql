-- Each day on which an account has a leg, with the account version and the rate in force.
WITH versions AS (
    SELECT d.*, v.account_number, v.char_type, v.currency_rk, v.currency_code
    FROM (SELECT DISTINCT oper_date, account_rk FROM {posting_legs}) d
    LEFT JOIN md_account_d v ON v.account_rk = d.account_rk
        AND v.data_actual_date <= d.oper_date AND d.oper_date <= v.data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY d.oper_date, d.account_rk ORDER BY v.data_actual_date DESC) = 1
)
SELECT v.*, r.data_actual_date AS rate_date, r.reduced_cource AS quote, ifnull(quote, 1) AS rate
FROM versions v
LEFT JOIN {rate_intervals} r ON r.currency_rk = v.currency_rk
    AND r.data_actual_date <= v.oper_date AND v.oper_date <= r.last_day
QUALIFY row_number() OVER (PARTITION BY v.oper_date, v.account_rk ORDER BY r.data_actual_date DESC) = 1
