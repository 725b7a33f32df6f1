SELECT id AS transaction_id,
       min(landed_at) AS first_landed,
       min(landed_at) FILTER (status = 'PENDING') AS pending_at,
       min(landed_at) FILTER (status = 'COMPLETED') AS completed_at,
       min(landed_at) FILTER (status = 'FAILED') AS failed_at,
       min(landed_at) FILTER (status = 'REVERSED') AS reversed_at,
       arg_max(status, change_pos) FILTER (status IS NOT NULL) AS last_status,
       date_diff('microsecond', pending_at, least(completed_at, failed_at)) / 1e6 AS seconds_pending
FROM landed_transactions
WHERE id IS NOT NULL
GROUP BY id
