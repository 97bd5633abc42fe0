SELECT table_name AS Measurement FROM table_listing
WHERE db_schema_name = 'iox' AND NOT regexp_matches(table_name, 'downsampled|win_proc')
