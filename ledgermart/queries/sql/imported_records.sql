SELECT delivery AS file_name, v[1]::DATE AS from_date, v[2]::DATE AS to_date, v[3] AS chapter,
       v[4] AS ledger_account, v[5] AS characteristic,
       a[1] AS balance_in_rub, a[2] AS balance_in_val, a[3] AS balance_in_total,
       a[4] AS turn_deb_rub, a[5] AS turn_deb_val, a[6] AS turn_deb_total,
       a[7] AS turn_cre_rub, a[8] AS turn_cre_val, a[9] AS turn_cre_total,
       a[10] AS balance_out_rub, a[11] AS balance_out_val, a[12] AS balance_out_total
FROM (SELECT *, v[6:]::DECIMAL(23, 8)[] AS a FROM {typed_records} WHERE feed = 'dm_f101_round_f' AND passes)
