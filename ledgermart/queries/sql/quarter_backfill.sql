SELECT * FROM {trial_balances} WHERE day(from_date) = 1
