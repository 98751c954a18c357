SELECT table_schema, table_name, field,
       translate(substr(v, 1, 100), '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz',
                 '9999999999AAAAAAAAAAAAAAAAAAAAAAAAAAaaaaaaaaaaaaaaaaaaaaaaaaaa')
           || CASE WHEN strlen(v) > 100 THEN '...' ELSE '' END AS pattern,
       count(*) AS n
FROM cells GROUP BY ALL
