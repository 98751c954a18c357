SELECT f.table_schema, f.table_name, f.field, f.value, f.n,
       floor((2 * 10000 * f.n + m.rec_count) / (2 * m.rec_count)) / 10000.0 AS share
FROM value_frequencies f JOIN column_metrics m USING (table_schema, table_name, field)
WHERE m.cardinality <= 20
