SELECT 'staff' AS table_schema, 'departments' AS table_name, (SELECT count(*) FROM departments) AS rec_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM departments)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT * FROM departments GROUP BY ALL HAVING count(*) > 1)) AS repeated_groups
UNION ALL
SELECT 'staff', 'staff_members', (SELECT count(*) FROM staff_members),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM staff_members)),
       (SELECT count(*) FROM (SELECT * FROM staff_members GROUP BY ALL HAVING count(*) > 1))
UNION ALL
SELECT 'staff', 'pay_records', (SELECT count(*) FROM pay_records),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pay_records)),
       (SELECT count(*) FROM (SELECT * FROM pay_records GROUP BY ALL HAVING count(*) > 1))
UNION ALL
SELECT 'store', 'rentals', (SELECT count(*) FROM rentals),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM rentals)),
       (SELECT count(*) FROM (SELECT * FROM rentals GROUP BY ALL HAVING count(*) > 1))
UNION ALL
SELECT 'store', 'payments', (SELECT count(*) FROM payments),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)),
       (SELECT count(*) FROM (SELECT * FROM payments GROUP BY ALL HAVING count(*) > 1))
