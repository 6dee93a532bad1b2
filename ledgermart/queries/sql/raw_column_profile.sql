SELECT 'raw_' || feed AS table_name, delivery::DATE AS delivered_on, column_name, count(*) AS row_count,
       count(*) - count(raw_value) AS null_count,
       count(*) FILTER (regexp_full_match(raw_value, ' *')) AS blank_count,
       count(DISTINCT raw_value) AS distinct_count, max(length(raw_value)) AS max_length,
       count(*) FILTER (length(raw_value) > width) AS cut_count
FROM {typed_cells}
WHERE source = 'dated'
GROUP BY ALL
