WITH $landed, $three_runs, $run_facts,
first_loads AS (SELECT * FROM run_facts WHERE id IS NOT NULL QUALIFY run_time = min(run_time) OVER (PARTITION BY id)),
owners AS (SELECT * FROM run_rows WHERE source_table = 'accounts' AND customer_id IS NOT NULL)
SELECT f.id AS transaction_id, f.account_id, f.amount, arg_min(o.customer_id, o.run_time) AS customer_id,
       f.run_time AS first_loaded, nullif(min(o.run_time), f.run_time) AS repaired_at
FROM first_loads f LEFT JOIN owners o ON o.id = f.account_id AND o.run_time >= f.run_time
GROUP BY f.id, f.account_id, f.amount, f.run_time
