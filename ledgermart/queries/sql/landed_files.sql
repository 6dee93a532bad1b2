WITH lines AS (FROM {split_lines}), headers AS (
    SELECT feed, file_name, list_transform(fields, lambda name: lower(name)) AS header
    FROM lines WHERE line_no = 1
), known AS (SELECT feed, list(column_name ORDER BY position) AS names FROM {feed_fields} GROUP BY feed)
SELECT feed, file_name, header, names,
       ifnull(bool_and(is_readable AND len(fields) <= len(header)) AND list_has_all(names, header)
           AND list_unique(header) = len(header), false) AS landed
FROM lines JOIN known USING (feed) LEFT JOIN headers USING (feed, file_name)
GROUP BY feed, file_name, header, names
