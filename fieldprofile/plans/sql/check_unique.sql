SELECT table_name, field AS column_name, v AS value, count(*) AS n
FROM cells
WHERE (table_name, field) IN (('departments', 'dept_no'), ('staff_members', 'emp_no'),
                              ('rentals', 'rental_id'), ('payments', 'payment_id'))
  AND v IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
