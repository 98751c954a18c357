SELECT table_schema, table_name, field, ts_min AS timestamp_min, ts_max AS timestamp_max
FROM column_metrics WHERE is_timestamp = 1
