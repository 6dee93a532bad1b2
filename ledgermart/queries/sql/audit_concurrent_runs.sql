WITH runs AS (FROM etl_log WHERE end_time > start_time)
SELECT r.log_id, r.process_name, r.step_name, count(*) AS overlapping,
       count(*) FILTER (o.start_time <= r.start_time) AS running_at_start
FROM runs r
JOIN runs o ON o.process_name = r.process_name AND o.step_name = r.step_name
    AND o.details IS NOT DISTINCT FROM r.details AND o.log_id <> r.log_id
    AND o.start_time < r.end_time AND r.start_time < o.end_time
GROUP BY ALL
