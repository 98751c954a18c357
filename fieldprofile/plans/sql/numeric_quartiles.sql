-- Values at 1-based ranks floor((j * N + 2) / 4) of each numeric column in numeric order.
SELECT table_schema, table_name, field,
       max(CASE WHEN rn = (1 * n + 2) // 4 THEN x END) AS numeric_lower_quartile,
       max(CASE WHEN rn = (2 * n + 2) // 4 THEN x END) AS numeric_median,
       max(CASE WHEN rn = (3 * n + 2) // 4 THEN x END) AS numeric_upper_quartile
FROM (
    SELECT cells.table_schema, cells.table_name, cells.field, TRY_CAST(v AS DOUBLE) AS x,
           row_number() OVER (PARTITION BY cells.table_schema, cells.table_name, cells.field
                              ORDER BY TRY_CAST(v AS DOUBLE)) AS rn,
           count(*) OVER (PARTITION BY cells.table_schema, cells.table_name, cells.field) AS n
    FROM cells JOIN column_metrics m USING (table_schema, table_name, field)
    WHERE m.is_numeric = 1
) AS ranked
GROUP BY table_schema, table_name, field
