SELECT * FROM {trial_balances} WHERE to_date = DATE '2018-01-31'
