SELECT table_schema, table_name, field, rec_count FROM column_metrics
