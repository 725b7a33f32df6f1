WITH $landed, $three_runs, $run_facts,
writes AS (
    SELECT id, min(first_seen) AS first_loaded, max(first_seen) AS run_time
    FROM (SELECT id, change_pos, min(run_time) AS first_seen FROM landed_transactions
          JOIN runs ON landed_at < sees_before GROUP BY ALL)
    GROUP BY ALL
)
SELECT id AS transaction_id, account_id, customer_id, amount, status, created AS transaction_time, first_loaded,
       run_time AS load_timestamp
FROM run_facts JOIN writes USING (id, run_time)
