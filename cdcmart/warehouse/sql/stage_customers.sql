WITH $landed
SELECT id::VARCHAR AS customer_id, first_name, last_name, email, created AS created_at,
       TIMESTAMP '2026-03-01' AS load_timestamp
FROM versions WHERE source_table = 'customers' AND place = 1
