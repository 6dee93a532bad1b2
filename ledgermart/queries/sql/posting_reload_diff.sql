WITH postings AS MATERIALIZED (
    SELECT * EXCLUDE (source, is_final) FROM {posting_states} WHERE source = 'dated' AND delivery <> ''
), pairs AS (
    SELECT lag(delivery) OVER (ORDER BY delivery) AS earlier, delivery AS later
    FROM (SELECT DISTINCT delivery FROM postings)
    QUALIFY earlier IS NOT NULL
)
SELECT later::DATE AS delivered_on, postings.* EXCLUDE delivery,
       count(*) FILTER (delivery = earlier) AS copies_before, count(*) FILTER (delivery = later) AS copies_after
FROM pairs JOIN postings ON delivery IN (earlier, later)
GROUP BY ALL
HAVING copies_before <> copies_after
