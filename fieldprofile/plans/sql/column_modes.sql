SELECT table_schema, table_name, field,
       string_agg(value, ', ' ORDER BY rk) FILTER (WHERE rk <= 5) AS modes
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_schema, table_name, field
                                 ORDER BY n DESC, value ASC NULLS FIRST) AS rk
    FROM value_frequencies
) AS ranked
GROUP BY table_schema, table_name, field
