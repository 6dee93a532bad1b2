WITH records AS MATERIALIZED (
    FROM {typed_records} WHERE source = 'dated' OR feed = 'md_currency_d'
), outcomes AS (
    SELECT feed, delivery, passes, if(passes, if(count(key) = 0, count(*), count(DISTINCT key)), NULL) AS written
    FROM records GROUP BY feed, delivery, passes
    UNION ALL
    SELECT feed, file_name, landed, if(landed, 0, NULL)
    FROM {landed_files}
    WHERE feed = 'md_currency_d' AND file_name NOT IN (SELECT delivery FROM records WHERE source = 'file')
), keys AS (
    SELECT feed, delivery, key FROM records WHERE passes
    UNION ALL SELECT 'ft_balance_f', '', [on_date::VARCHAR, account_rk::VARCHAR] FROM ft_balance_f
    UNION ALL SELECT 'md_account_d', '', [data_actual_date::VARCHAR, account_rk::VARCHAR] FROM md_account_d
    UNION ALL SELECT 'md_exchange_rate_d', '', [data_actual_date::VARCHAR, currency_rk::VARCHAR]
    FROM md_exchange_rate_d
    UNION ALL SELECT 'md_ledger_account_s', '', [ledger_account::VARCHAR, start_date::VARCHAR]
    FROM md_ledger_account_s
)
SELECT feed AS table_name, delivery, if(passes, 'SUCCESS', 'FAILED') AS status, written AS rows_affected,
       CASE WHEN feed = 'ft_posting_f' THEN ifnull(
                last_value(written IGNORE NULLS) OVER (PARTITION BY feed ORDER BY delivery),
                (SELECT count(*) FROM ft_posting_f))
            ELSE (SELECT count(DISTINCT key) FROM keys k WHERE k.feed = o.feed AND k.delivery <= o.delivery)
       END AS table_rows
FROM outcomes o
