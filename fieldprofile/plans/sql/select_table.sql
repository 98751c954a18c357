SELECT table_schema, table_name, column_name FROM catalog_columns
WHERE table_schema = 'store' AND table_name = 'payments'
