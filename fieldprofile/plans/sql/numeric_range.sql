SELECT table_schema, table_name, field, x_min AS numeric_min, x_max AS numeric_max
FROM column_metrics WHERE is_numeric = 1
