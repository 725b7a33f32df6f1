WITH $landed, $three_runs, $histories, $run_facts, $watermark_facts,
names(table_name, source_table) AS (
    VALUES ('snapshot_customers', 'customers'), ('customer_mart', 'customers'), ('snapshot_accounts', 'accounts'),
           ('accounts_mart', 'accounts'), ('fact_transactions_incremental', 'transactions')
),
stored_rows AS (
    SELECT r.run_time, source_table, id, h.run_time AS stamp, coalesce(valid_to > r.run_time, true) AS is_open, cents
    FROM histories h JOIN runs r ON h.run_time <= r.run_time
    UNION ALL
    SELECT r.run_time, 'transactions', id, t.run_time, true, cents
    FROM taken t JOIN runs r ON t.run_time <= r.run_time
    QUALIFY id IS NULL OR t.run_time = max(t.run_time) OVER (PARTITION BY id, r.run_time)
)
SELECT run_time, table_name, count(stamp) AS row_count, count(DISTINCT id) AS id_count,
       count(*) FILTER (stamp = run_time) AS new_rows,
       CASE WHEN source_table <> 'transactions' THEN count(*) FILTER (is_open) END AS open_rows,
       CASE WHEN source_table <> 'customers' THEN coalesce(sum(cents) FILTER (is_open), 0)::DOUBLE END AS money_total
FROM (SELECT * FROM runs, names) LEFT JOIN stored_rows USING (run_time, source_table)
GROUP BY run_time, table_name, source_table
