WITH versions(table_name, key_id, start_date, last_day) AS (
    SELECT 'md_account_d', account_rk, data_actual_date, data_actual_end_date FROM md_account_d
    UNION ALL SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, last_day FROM {rate_intervals}
    UNION ALL SELECT 'md_ledger_account_s', ledger_account, start_date, ifnull(end_date, DATE '2999-12-31')
    FROM md_ledger_account_s
), reaches AS (
    SELECT *, (
        SELECT max(e.last_day) FROM versions e
        WHERE e.table_name = v.table_name AND e.key_id = v.key_id
            AND e.start_date < v.start_date AND e.start_date <= e.last_day
    ) AS reach
    FROM versions v
)
SELECT table_name, key_id, start_date,
       CASE WHEN last_day < start_date THEN 'reversed' WHEN start_date <= reach THEN 'overlap'
            WHEN start_date > reach + 1 THEN 'gap' END AS issue,
       CASE issue WHEN 'reversed' THEN start_date - last_day WHEN 'gap' THEN start_date - reach - 1
            ELSE least(last_day, reach) - start_date + 1 END AS day_count
FROM reaches
WHERE issue IS NOT NULL
