WITH stored(mart, slice_date, amount) AS (
    SELECT 'dm_account_turnover_f', on_date, debet_amount_rub + credit_amount_rub FROM {account_turnover}
    UNION ALL SELECT 'dm_account_balance_f', on_date, balance_out_rub FROM {opening_balance}
    UNION ALL SELECT 'dm_account_balance_f', on_date, balance_out_rub FROM {account_balance}
    UNION ALL SELECT 'dm_f101_round_f', to_date, balance_out_total FROM {trial_balance}
), slices(mart, slice_date) AS (
    SELECT 'dm_account_turnover_f', DATE '2018-01-01' + range::INTEGER FROM range(31)
    UNION ALL SELECT 'dm_account_balance_f', DATE '2017-12-31' + range::INTEGER FROM range(32)
    UNION ALL SELECT 'dm_f101_round_f', DATE '2018-01-31'
)
SELECT mart, slice_date, count(s.mart) AS row_count, ifnull(sum(amount), 0) AS total_rub
FROM slices LEFT JOIN stored s USING (mart, slice_date)
GROUP BY ALL
