SELECT table_schema, table_name, field,
       string_agg(pattern, ', ' ORDER BY rk) FILTER (WHERE rk <= 5) AS popular_patterns
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_schema, table_name, field
                                 ORDER BY n DESC, pattern ASC NULLS FIRST) AS rk
    FROM pattern_frequencies
) AS ranked
GROUP BY table_schema, table_name, field
