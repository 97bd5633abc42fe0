SELECT db_schema_name, table_name FROM table_listing WHERE db_schema_name = 'iox'
