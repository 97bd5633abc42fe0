SELECT db_schema_name, table_name FROM table_listing
WHERE NOT regexp_matches(table_name, 'downsampled|win_proc')
