SELECT oper_date, leg, account_rk, other_account_rk, amount, account_number, char_type, currency_rk, rate,
       round(amount * rate, 8)::DECIMAL(23, 8) AS amount_rub
FROM {posting_legs} JOIN {account_days} USING (oper_date, account_rk)
