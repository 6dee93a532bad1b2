WITH texts AS (SELECT ifnull(COLUMNS(*)::VARCHAR, '') FROM {quarter_backfill})
SELECT 1 AS line_no, string_agg(column_name, ';' ORDER BY position) AS line
FROM {feed_fields} WHERE feed = 'dm_f101_round_f'
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY fields[4], fields[5], fields[1]),
       array_to_string(list_transform(
           fields, lambda f: if(regexp_matches(f, '[;"\r\n]'), '"' || replace(f, '"', '""') || '"', f)
       ), ';')
FROM (SELECT list_value(*COLUMNS(*)) AS fields FROM texts)
