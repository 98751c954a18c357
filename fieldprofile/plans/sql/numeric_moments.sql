SELECT table_schema, table_name, field, round(x_mean, 4) AS numeric_mean,
       round(x_std, 4) AS numeric_std_dev
FROM column_metrics WHERE is_numeric = 1
