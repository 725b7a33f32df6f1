WITH $landed, $three_runs, $run_facts
SELECT id::VARCHAR AS transaction_id, account_id::VARCHAR AS account_id, customer_id::VARCHAR AS customer_id, amount,
       related_account_id::VARCHAR AS related_account_id, status, txn_type AS transaction_type,
       created AS transaction_time, run_time AS load_timestamp
FROM run_facts WHERE run_time = '2026-03-01'
