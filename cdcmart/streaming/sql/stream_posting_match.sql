WITH $feed,
timely AS (
    SELECT * FROM changes WHERE commit_time BETWEEN broker_time - INTERVAL 24 HOUR AND broker_time + INTERVAL 24 HOUR
),
payments AS (
    SELECT * FROM timely WHERE source_table = 'transactions' AND op = 'c' AND status = 'COMPLETED' AND account_id IS NOT NULL
    QUALIFY feed_no = min(feed_no) OVER (PARTITION BY id, commit_time)
)
SELECT p.id AS transaction_id, p.account_id, p.commit_time, u.commit_time AS posted_at, u.balance
FROM payments p LEFT JOIN (SELECT * FROM timely WHERE source_table = 'accounts' AND op = 'u') u
  ON u.id = p.account_id AND u.commit_time BETWEEN p.commit_time AND p.commit_time + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY p.id, p.commit_time ORDER BY u.commit_time, u.feed_no) = 1
