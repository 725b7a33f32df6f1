WITH $landed, $three_runs, $histories
SELECT id::VARCHAR AS customer_id, first_name, last_name, email, created AS created_at, run_time AS load_timestamp,
       md5(concat_ws('|', id, run_time)) AS version_id, run_time AS valid_from, valid_to
FROM histories WHERE source_table = 'customers'
