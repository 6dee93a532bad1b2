-- The log of a landing run. The wording of an error is free, so only its presence is stated.
SELECT 'csv_to_raw' AS process_name, 'load_raw_' || feed AS step_name, file_name AS csv_file,
       if(landed, 'SUCCESS', 'FAILED') AS status, if(landed, count(texts), NULL) AS rows_affected,
       NOT landed AS error_affected
FROM {landed_files} LEFT JOIN {landed_records} USING (feed, file_name)
WHERE feed <> 'dm_f101_round_f'
GROUP BY feed, file_name, landed
