SELECT table_schema, table_name, field, fill_count FROM column_metrics
