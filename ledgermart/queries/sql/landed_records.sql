SELECT feed, file_name,
       list_transform(names, lambda name: nullif(fields[list_position(header, name)], '')) AS texts
FROM {split_lines} JOIN {landed_files} USING (feed, file_name)
WHERE landed AND line_no > 1 AND NOT is_empty
