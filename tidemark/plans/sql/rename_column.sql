SELECT table_catalog, db_schema_name, table_name AS Measurement, table_type FROM table_listing
