WITH records AS (
    SELECT 'raw_' || feed AS table_name, delivery::DATE AS delivered_on,
           (max(typed) FILTER (in_key AND form <> 'integer'))::DATE AS key_date,
           (max(typed) FILTER (in_key AND form = 'integer'))::BIGINT AS key_id,
           list(raw_value ORDER BY position) FILTER (NOT in_key) AS others
    FROM {typed_cells}
    WHERE source = 'dated'
    GROUP BY feed, delivery, record
)
SELECT table_name, delivered_on, key_date, key_id, count(*) AS row_count, count(DISTINCT others) AS variants
FROM records
WHERE key_date IS NOT NULL AND key_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
