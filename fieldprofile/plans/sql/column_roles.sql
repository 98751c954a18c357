SELECT table_schema, table_name, field, rec_count, fill_count, cardinality,
       CASE WHEN fill_count = 0 THEN 'empty'
            WHEN fill_count = rec_count AND cardinality = rec_count THEN 'key'
            WHEN cardinality = 1 THEN 'constant'
            ELSE 'other' END AS role
FROM column_metrics
