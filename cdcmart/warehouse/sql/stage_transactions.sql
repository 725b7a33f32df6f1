WITH $landed
SELECT id::VARCHAR AS transaction_id, account_id::VARCHAR AS account_id, amount, txn_type AS transaction_type,
       related_account_id::VARCHAR AS related_account_id, status, created AS transaction_time,
       TIMESTAMP '2026-03-01' AS load_timestamp
FROM versions WHERE source_table = 'transactions' AND place = 1
