WITH $landed, $three_runs, $histories
SELECT id::VARCHAR AS account_id, customer_id::VARCHAR AS customer_id, account_type, balance, currency,
       created AS created_at, run_time AS effective_from, valid_to AS effective_to, valid_to IS NULL AS is_current
FROM histories WHERE source_table = 'accounts'
