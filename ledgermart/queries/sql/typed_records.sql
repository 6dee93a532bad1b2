-- `passes` judges each dated delivery or file alone, and `all_pass` a feed's files together.
WITH records AS (
    SELECT source, feed, delivery, list(typed ORDER BY position) AS v,
           list(typed ORDER BY position) FILTER (in_key) AS key,
           arg_min(column_name, position) FILTER (reason IS NOT NULL) AS bad_column
    FROM {typed_cells}
    GROUP BY source, feed, delivery, record
), counted AS (
    SELECT *, key IS NULL OR feed = 'md_exchange_rate_d' AS may_repeat,
           count(*) OVER (PARTITION BY source, feed, delivery, key) AS in_delivery,
           count(*) OVER (PARTITION BY source, feed, key) AS in_feed
    FROM records
)
SELECT source, feed, delivery, v, key, bad_column,
       bool_and(bad_column IS NULL AND (may_repeat OR in_delivery = 1))
           OVER (PARTITION BY source, feed, delivery) AS passes,
       bool_and(bad_column IS NULL AND (may_repeat OR in_feed = 1)) OVER (PARTITION BY source, feed) AS all_pass
FROM counted
