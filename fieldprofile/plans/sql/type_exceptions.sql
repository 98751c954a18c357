, kinds AS (
    SELECT table_schema, table_name, field, v,
           translate(substr(v, 1, 100), '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz',
                     '9999999999AAAAAAAAAAAAAAAAAAAAAAAAAAaaaaaaaaaaaaaaaaaaaaaaaaaa')
               || CASE WHEN strlen(v) > 100 THEN '...' ELSE '' END AS pattern,
           CASE WHEN regexp_full_match(v, '[-+]?[0-9]+(\.[0-9]+)?') THEN 'numeric'
                WHEN pattern = '9999-99-99 99:99:99' THEN 'timestamp' ELSE 'other' END AS kind
    FROM cells
), shown AS (
    SELECT table_schema, table_name, field, kind AS shown_type
    FROM (SELECT *, count(*) OVER (PARTITION BY table_schema, table_name, field) AS n_rows FROM kinds)
    WHERE kind <> 'other'
    GROUP BY table_schema, table_name, field, kind, n_rows
    HAVING 2 * count(*) > n_rows AND count(*) < n_rows
)
SELECT table_schema, table_name, field, shown_type, pattern, count(*) AS n, min(v) AS example
FROM kinds JOIN shown USING (table_schema, table_name, field)
WHERE kind <> shown_type
GROUP BY ALL
