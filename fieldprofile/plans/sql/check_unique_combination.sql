SELECT table_schema, table_name, field, count(*) AS n
FROM stored_report GROUP BY ALL HAVING count(*) > 1
