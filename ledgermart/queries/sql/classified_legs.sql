-- Every leg with the groups that the estimates are made for.
SELECT oper_date, leg, account_rk, account_number[:5] AS ledger_account, currency_rk,
       amount::DOUBLE AS amount
FROM {posting_legs_enriched}
