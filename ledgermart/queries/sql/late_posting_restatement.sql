WITH on_time AS (FROM ft_posting_f WHERE received_at < TIMESTAMP '2018-02-01')
SELECT ledger_account, characteristic, c.turn_deb_total, c.turn_cre_total, c.balance_out_total,
       c.turn_deb_total - f.turn_deb_total AS turn_deb_change,
       c.turn_cre_total - f.turn_cre_total AS turn_cre_change,
       c.balance_out_total - f.balance_out_total AS balance_out_change
FROM {trial_balance} c
JOIN (WITH ft_posting_f AS (FROM on_time) FROM {trial_balance}) f USING (ledger_account, characteristic)
WHERE turn_deb_change <> 0 OR turn_cre_change <> 0 OR balance_out_change <> 0
