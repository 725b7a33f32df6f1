WITH $landed, $three_runs, $run_facts, $watermark_facts
SELECT t.id AS transaction_id,
       CASE WHEN f.id IS NOT NULL THEN 'stale' WHEN t.created IS NULL THEN 'no_time' ELSE 'late' END AS problem,
       t.created AS transaction_time, t.status AS staged_status, t.amount AS staged_amount,
       f.status AS stored_status, f.amount AS stored_amount
FROM transactions t LEFT JOIN facts f ON f.id = t.id
WHERE f.id IS NULL OR (t.account_id, t.txn_type, t.amount, t.related_account_id, t.status, t.created)
     IS DISTINCT FROM (f.account_id, f.txn_type, f.amount, f.related_account_id, f.status, f.created)
