-- Every cell of every catalog-listed column of schemas staff and store, in its text form,
-- computed over raw rows: (table_schema, table_name, field, v).
SELECT cells.table_schema, cells.table_name, cells.field, cells.v
FROM (
    SELECT 'staff' AS table_schema, 'departments' AS table_name,
        unnest(['dept_no', 'dept_name', 'manager_emp_no', 'opened_on', 'created_at']) AS field,
        unnest([dept_no, dept_name, CAST(manager_emp_no AS VARCHAR), CAST(opened_on AS VARCHAR),
                CAST(created_at AS VARCHAR)]) AS v
    FROM departments
    UNION ALL
    SELECT 'staff', 'staff_members',
        unnest(['emp_no', 'birth_date', 'first_name', 'last_name', 'gender', 'hire_date',
                'employee_code', 'email', 'phone', 'is_active', 'notes', 'last_update']),
        unnest([CAST(emp_no AS VARCHAR), CAST(birth_date AS VARCHAR), first_name, last_name, gender,
                hire_date, employee_code, email, phone,
                CASE WHEN is_active THEN '1' WHEN NOT is_active THEN '0' END,
                notes, CAST(last_update AS VARCHAR)])
    FROM staff_members
    UNION ALL
    SELECT 'staff', 'pay_records',
        unnest(['emp_no', 'salary', 'from_date', 'to_date', 'dept_no', 'pay_grade', 'bonus_pct',
                'loaded_at']),
        unnest([CAST(emp_no AS VARCHAR), CAST(salary AS VARCHAR), CAST(from_date AS VARCHAR),
                CAST(to_date AS VARCHAR), dept_no, pay_grade,
                CASE
                    WHEN bonus_pct IS NULL THEN NULL
                    WHEN isnan(bonus_pct) THEN 'NaN'
                    WHEN isinf(bonus_pct) AND bonus_pct > 0 THEN 'Infinity'
                    WHEN isinf(bonus_pct) THEN '-Infinity'
                    WHEN bonus_pct = 0 THEN '0.0'
                    WHEN abs(bonus_pct) < 0.001 OR abs(bonus_pct) >= 10000000 THEN
                        regexp_replace(rtrim(CAST(CAST(bonus_pct AS DECIMAL(38, 18)) AS VARCHAR), '0'),
                                       '\.$', '.0')
                    ELSE CAST(bonus_pct AS VARCHAR)
                END,
                CAST(loaded_at AS VARCHAR)])
    FROM pay_records
    UNION ALL
    SELECT 'store', 'rentals',
        unnest(['rental_id', 'rental_ts', 'inventory_id', 'patron_id', 'return_ts', 'staff_id',
                'channel', 'last_update']),
        unnest([CAST(rental_id AS VARCHAR), CAST(rental_ts AS VARCHAR), CAST(inventory_id AS VARCHAR),
                CAST(patron_id AS VARCHAR), CAST(return_ts AS VARCHAR), CAST(staff_id AS VARCHAR),
                channel, CAST(last_update AS VARCHAR)])
    FROM rentals
    UNION ALL
    SELECT 'store', 'payments',
        unnest(['payment_id', 'rental_id', 'patron_id', 'amount', 'method', 'payment_ref', 'paid_at',
                'last_update']),
        unnest([CAST(payment_id AS VARCHAR), CAST(rental_id AS VARCHAR), CAST(patron_id AS VARCHAR),
                CAST(amount AS VARCHAR), method, payment_ref, CAST(paid_at AS VARCHAR),
                CAST(last_update AS VARCHAR)])
    FROM payments
) AS cells
JOIN catalog_columns AS c
  ON c.table_schema = cells.table_schema AND c.table_name = cells.table_name
 AND c.column_name = cells.field
