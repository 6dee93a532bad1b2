SELECT 'raw_' || feed AS table_name, delivery::DATE AS delivered_on, column_name, raw_value, reason,
       count(*) AS row_count
FROM {typed_cells}
WHERE source = 'dated' AND reason IS NOT NULL
GROUP BY ALL
