SELECT table_name, regexp_matches(table_name, 'downsampled|win_proc') AS matches FROM table_listing
