SELECT table_schema, table_name, max(rec_count) AS rec_count, count(*) AS column_count,
       count(*) FILTER (WHERE fill_count = rec_count) AS full_columns,
       count(*) FILTER (WHERE fill_count = 0) AS empty_columns,
       floor((2 * 10000 * sum(fill_count) + max(rec_count) * count(*))
             / (2 * max(rec_count) * count(*))) / 10000.0 AS fill_share
FROM column_metrics GROUP BY table_schema, table_name
