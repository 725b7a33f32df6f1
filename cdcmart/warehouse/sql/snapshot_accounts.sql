WITH $landed, $three_runs, $histories
SELECT id::VARCHAR AS account_id, customer_id::VARCHAR AS customer_id, account_type, balance, currency,
       created AS created_at, run_time AS load_timestamp, md5(concat_ws('|', id, run_time)) AS version_id,
       run_time AS valid_from, valid_to
FROM histories WHERE source_table = 'accounts'
