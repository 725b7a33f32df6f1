WITH $landed, $three_runs, $histories, $run_facts,
calls(call_no, snapshots_until, marts_until, facts_until) AS (
    VALUES (1, '2026-02-01', '2026-02-01', '2026-02-01'), (2, '2026-02-15', '2026-02-01', '2026-02-01'),
           (3, '2026-02-15', '2026-02-15', '2026-02-01'), (4, '2026-02-15', '2026-02-15', '2026-03-01'),
           (5, '2026-03-01', '2026-03-01', '2026-03-01')
),
measured AS (
    SELECT call_no, unnest([
        {table_name: 'snapshot_customers', source: 'customers', until: snapshots_until},
        {table_name: 'snapshot_accounts', source: 'accounts', until: snapshots_until},
        {table_name: 'customer_mart', source: 'customers', until: marts_until},
        {table_name: 'accounts_mart', source: 'accounts', until: marts_until},
        {table_name: 'fact_transactions_incremental', source: 'transactions', until: facts_until}
    ], recursive := true) FROM calls
),
written AS (
    SELECT source_table, NULL AS merged_on, run_time FROM histories
    UNION ALL
    SELECT 'transactions', id, run_time FROM run_facts
    WHERE run_time = '2026-02-01' OR (run_time = '2026-03-01'
      AND created > (SELECT max(created) FROM run_facts WHERE run_time = '2026-02-01'))
)
SELECT call_no, table_name, count(run_time) - count(merged_on) + count(DISTINCT merged_on) AS row_count,
       max(run_time) AS latest_stamp
FROM measured LEFT JOIN written ON source_table = source AND run_time <= until::TIMESTAMP
GROUP BY ALL
