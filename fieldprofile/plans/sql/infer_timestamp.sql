SELECT table_schema, table_name, field, is_timestamp FROM column_metrics
