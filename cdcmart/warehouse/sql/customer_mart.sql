WITH $landed, $three_runs, $histories
SELECT id::VARCHAR AS customer_id, first_name, last_name, email, created AS created_at, run_time AS load_timestamp,
       run_time AS effective_from, valid_to AS effective_to,
       valid_to IS NOT NULL AS is_current, valid_to IS NULL AS is_open
FROM histories WHERE source_table = 'customers'
