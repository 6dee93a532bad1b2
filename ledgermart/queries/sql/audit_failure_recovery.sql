WITH runs AS (
    SELECT *, dense_rank() OVER (ORDER BY process_name, step_name, details) AS task,
           row_number() OVER (PARTITION BY process_name, step_name, details ORDER BY start_time, log_id) AS place
    FROM etl_log
)
SELECT f.log_id, f.process_name, f.step_name, s.log_id AS recovered_by, s.place - f.place - 1 AS runs_between,
       epoch_us(s.start_time) - epoch_us(f.start_time) AS wait_us
FROM runs f ASOF LEFT JOIN (FROM runs WHERE status = 'SUCCESS') s ON f.task = s.task AND f.place < s.place
WHERE f.status = 'FAILED'
