SELECT table_schema, table_name, column_name FROM catalog_columns
WHERE table_schema = 'staff' AND column_name IN ('emp_no', 'dept_no')
