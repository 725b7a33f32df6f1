WITH $landed, $feed, $raw_rows,
runs(run_time, sees_before) AS (
    VALUES (TIMESTAMP '2026-03-01', TIMESTAMP '-infinity'),
           (TIMESTAMP '2026-03-04', TIMESTAMP '2026-03-04'),
           (TIMESTAMP '2026-03-08', TIMESTAMP 'infinity')
),
seen AS (SELECT * FROM raw_rows JOIN runs ON feed_no IS NULL OR broker_time < sees_before),
run_rows AS (SELECT * FROM seen QUALIFY place = min(place) OVER (PARTITION BY source_table, id, run_time)),
writes AS (
    SELECT id, max(first_seen) AS run_time
    FROM (SELECT id, place, min(run_time) AS first_seen FROM seen WHERE source_table = 'transactions' GROUP BY ALL)
    GROUP BY ALL
),
facts AS (
    SELECT t.*, (SELECT arg_min(a.customer_id, a.run_time) FROM run_rows a
                 WHERE a.source_table = 'accounts' AND a.id = t.account_id AND a.run_time >= t.run_time
                   AND a.customer_id IS NOT NULL) AS owner_id
    FROM run_rows t JOIN writes USING (id, run_time) WHERE source_table = 'transactions'
),
final_rows AS (SELECT * FROM raw_rows WHERE place = 1)
SELECT f.id::VARCHAR AS transaction_id, f.account_id::VARCHAR AS account_id, f.owner_id::VARCHAR AS customer_id,
       f.related_account_id::VARCHAR AS related_account_id, f.amount, f.status, f.txn_type AS transaction_type,
       f.created AS transaction_time, f.run_time AS load_timestamp, a.balance, c.email
FROM facts f
LEFT JOIN final_rows a ON a.source_table = 'accounts' AND a.id = f.account_id
LEFT JOIN final_rows c ON c.source_table = 'customers' AND c.id = f.owner_id
