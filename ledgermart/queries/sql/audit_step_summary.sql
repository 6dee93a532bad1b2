WITH steps AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start, process_name, step_name, count(*) AS runs,
           count(*) FILTER (status = 'SUCCESS') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed,
           count(*) FILTER (status NOT IN ('SUCCESS', 'FAILED')) AS unfinished,
           (sum(rows_affected) FILTER (status = 'SUCCESS'))::BIGINT AS rows_total,
           list_sort(list(epoch_us(end_time) - epoch_us(start_time))
               FILTER (status = 'SUCCESS' AND end_time >= start_time)) AS durations
    FROM etl_log
    GROUP BY ALL
)
SELECT * EXCLUDE durations, durations[(len(durations) + 1) // 2] AS median_us,
       durations[(95 * len(durations) + 99) // 100] AS p95_us, durations[-1] AS max_us
FROM steps
