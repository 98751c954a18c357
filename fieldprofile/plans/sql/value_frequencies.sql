SELECT table_schema, table_name, field,
       substr(v, 1, 100) || CASE WHEN strlen(v) > 100 THEN '...' ELSE '' END AS value,
       count(*) AS n
FROM cells GROUP BY ALL
