SELECT table_schema, table_name, field, fill_rate FROM column_metrics
