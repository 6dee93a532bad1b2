WITH named AS (
    SELECT *, try(details ->> '$.on_date') AS written, try_cast(written AS DATE) AS on_date FROM etl_log
), latest AS (
    FROM named
    WHERE regexp_full_match(written, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND on_date >= DATE '0001-01-01'
    QUALIFY row_number() OVER (PARTITION BY step_name, on_date ORDER BY start_time DESC, log_id DESC) = 1
), turnover AS (FROM latest WHERE step_name = 'load_dm_account_turnover_f'),
balance AS (FROM latest WHERE step_name = 'load_dm_account_balance_f'),
days AS (
    SELECT coalesce(t.on_date, b.on_date) AS on_date, t.status AS turnover_status, b.status AS balance_status,
           CASE WHEN NOT ifnull(t.status = 'SUCCESS' AND b.status = 'SUCCESS', false) THEN 'incomplete'
                WHEN t.start_time > b.start_time THEN 'stale_turnover'
                WHEN eve.start_time > b.start_time THEN 'stale_opening' ELSE 'current' END AS day_state
    FROM turnover t
    FULL JOIN balance b ON b.on_date = t.on_date
    LEFT JOIN balance eve ON eve.on_date + 1 = b.on_date
)
SELECT *, (
    SELECT min(e.on_date) FROM days e
    WHERE e.day_state <> 'current' AND e.on_date BETWEEN date_trunc('month', d.on_date) AND d.on_date
) AS rerun_from
FROM days d
