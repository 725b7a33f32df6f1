WITH $landed, $three_runs, $histories, $run_facts, $watermark_facts,
offered AS (
    SELECT source_table, id AS key FROM landed_rows WHERE source_table <> 'accounts' AND landed_at >= '2026-02-15'
    UNION ALL SELECT source_table, customer_id FROM versions WHERE source_table = 'accounts' AND place = 1
),
clashes AS (SELECT source_table, key, count(*) AS occurrences FROM offered WHERE key IS NOT NULL GROUP BY ALL),
stored_rows AS (
    SELECT source_table, CASE source_table WHEN 'customers' THEN id ELSE customer_id END AS key, run_time FROM histories
    UNION ALL SELECT 'transactions', id, min(run_time) FROM taken GROUP BY id
)
SELECT CASE source_table WHEN 'transactions' THEN 'fact_transactions_incremental'
            ELSE 'snapshot_' || source_table END AS table_name,
       key::VARCHAR AS key_value, occurrences,
       count(*) FILTER (run_time < '2026-03-01') AS rows_after_refusal, count(run_time) AS rows_after_run
FROM clashes LEFT JOIN stored_rows USING (source_table, key)
WHERE occurrences > 1
GROUP BY ALL
