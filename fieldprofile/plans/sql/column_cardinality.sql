SELECT table_schema, table_name, field, cardinality FROM column_metrics
