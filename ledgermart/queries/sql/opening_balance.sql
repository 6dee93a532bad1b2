SELECT on_date, account_rk, balance_out,
       round(balance_out * ifnull(rate, 1), 8)::DECIMAL(23, 8) AS balance_out_rub
FROM ft_balance_f LEFT JOIN {daily_rate_calendar} USING (currency_rk, on_date)
WHERE on_date = DATE '2017-12-31'
