SELECT feed, file_name, array_to_string(list_transform(texts, lambda t: ifnull(t, '')), '|') AS record
FROM {landed_records}
WHERE feed <> 'dm_f101_round_f'
