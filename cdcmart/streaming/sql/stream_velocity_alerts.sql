WITH $feed
SELECT account_id, time_bucket(INTERVAL 15 MINUTE, created) - INTERVAL 15 MINUTE * back AS window_start,
       count(*) AS txn_count, coalesce(sum(cents), 0)::DOUBLE AS total_amount,
       count(DISTINCT related_account_id) AS receivers
FROM new_transactions, range(4) AS quarters(back)
WHERE txn_type IN ('WITHDRAWAL', 'TRANSFER') AND account_id IS NOT NULL
GROUP BY ALL HAVING txn_count >= 3
