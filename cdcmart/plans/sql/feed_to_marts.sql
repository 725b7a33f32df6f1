WITH $landed, $feed, $raw_rows,
runs(run_time) AS (VALUES (TIMESTAMP '2026-03-01'), (TIMESTAMP '2026-03-08')),
run_rows AS (
    SELECT * FROM raw_rows JOIN runs ON feed_no IS NULL OR run_time = '2026-03-08'
    QUALIFY place = min(place) OVER (PARTITION BY source_table, id, run_time)
),
$histories, $run_facts, $watermark_facts,
open_versions AS (SELECT * FROM histories WHERE valid_to IS NULL)
SELECT f.id::VARCHAR AS transaction_id, f.account_id::VARCHAR AS account_id, f.customer_id::VARCHAR AS customer_id,
       f.amount, f.status, f.created AS transaction_time, f.run_time AS load_timestamp, a.balance, c.email
FROM facts f
LEFT JOIN open_versions a ON a.source_table = 'accounts' AND a.id = f.account_id
LEFT JOIN open_versions c ON c.source_table = 'customers' AND c.id = f.customer_id
