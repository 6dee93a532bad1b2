WITH month_ends AS (
    SELECT on_date, account_rk, v.currency_rk, v.currency_code, balance_out, balance_out_rub
    FROM {quarter_balances} JOIN md_account_d v USING (account_rk)
    WHERE year(on_date) = 2018 AND on_date = last_day(on_date) AND balance_out IS NOT NULL
        AND data_actual_date <= on_date AND on_date <= data_actual_end_date
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY on_date, account_rk)
)
SELECT on_date, account_rk, currency_rk, balance_out, balance_out_rub, rate,
       round(balance_out * rate, 8) AS revalued_rub, revalued_rub - balance_out_rub AS difference
FROM month_ends LEFT JOIN (FROM {daily_rate_calendar} WHERE status = 'quoted') USING (currency_rk, on_date)
WHERE currency_code NOT IN ('810', '643')
