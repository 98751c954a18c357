SELECT table_schema, table_name, field, is_numeric FROM column_metrics
