WITH $landed
SELECT id::VARCHAR AS account_id, customer_id::VARCHAR AS customer_id, account_type, balance, currency,
       created AS created_at, TIMESTAMP '2026-03-01' AS load_timestamp
FROM versions WHERE source_table = 'accounts' AND place = 1
