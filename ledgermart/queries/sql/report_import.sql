SELECT * EXCLUDE file_name FROM {imported_records}
