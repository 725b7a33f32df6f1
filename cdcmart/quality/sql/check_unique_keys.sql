WITH $landed
SELECT 'customers' AS source_table, 'email' AS column_name, email AS key_value, count(*) AS occurrences
FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT source_table, 'id', id::VARCHAR, count(DISTINCT created_at)
FROM versions WHERE id IS NOT NULL GROUP BY source_table, id HAVING count(DISTINCT created_at) > 1
