SELECT table_schema, table_name, field, min_length, max_length, ave_length FROM column_metrics
