SELECT r.table_schema, r.table_name, r.field, r.ver, r.rec_count
FROM stored_report r
WHERE NOT EXISTS (SELECT 1 FROM catalog_columns c WHERE c.table_schema = r.table_schema
                  AND c.table_name = r.table_name AND c.column_name = r.field)
