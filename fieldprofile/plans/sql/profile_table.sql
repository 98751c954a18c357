-- The 24 report columns of staff.pay_records from the per-column queries.
SELECT m.table_schema, m.table_name, m.field, m.rec_count, m.fill_count, m.fill_rate, m.cardinality,
       mo.modes, m.min_length, m.max_length, m.ave_length, m.is_numeric, m.is_timestamp,
       CASE WHEN m.is_numeric = 1 THEN m.x_min END AS numeric_min,
       CASE WHEN m.is_numeric = 1 THEN m.x_max END AS numeric_max,
       CASE WHEN m.is_numeric = 1 THEN round(m.x_mean, 4) END AS numeric_mean,
       CASE WHEN m.is_numeric = 1 THEN round(m.x_std, 4) END AS numeric_std_dev,
       q.numeric_lower_quartile, q.numeric_median, q.numeric_upper_quartile,
       CASE WHEN m.is_timestamp = 1 THEN m.ts_min END AS timestamp_min,
       CASE WHEN m.is_timestamp = 1 THEN m.ts_max END AS timestamp_max,
       pp.popular_patterns, rp.rare_patterns
FROM column_metrics m
JOIN column_modes mo USING (table_schema, table_name, field)
JOIN popular_patterns pp USING (table_schema, table_name, field)
JOIN rare_patterns rp USING (table_schema, table_name, field)
LEFT JOIN numeric_quartiles q USING (table_schema, table_name, field)
WHERE m.table_schema = 'staff' AND m.table_name = 'pay_records'
