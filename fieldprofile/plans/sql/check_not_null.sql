SELECT c.table_schema, c.table_name, c.column_name, count(*) FILTER (WHERE cells.v IS NULL) AS null_rows
FROM cells JOIN catalog_columns c
  ON c.table_schema = cells.table_schema AND c.table_name = cells.table_name
 AND c.column_name = cells.field
WHERE c.is_nullable = 'NO'
GROUP BY ALL
