SELECT table_name AS measurement,
       lower('Lab_Metrics') || '-' || lower(replace(table_name, '_', '-')) || '-parquet-filesize-report' AS key
FROM table_listing
WHERE db_schema_name = 'iox' AND NOT regexp_matches(table_name, 'downsampled|win_proc')
