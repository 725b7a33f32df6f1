WITH $feed,
pendings AS (
    SELECT * FROM changes WHERE source_table = 'transactions' AND status = 'PENDING'
    QUALIFY feed_no = min(feed_no) OVER (PARTITION BY id)
),
endings AS (SELECT * FROM changes WHERE source_table = 'transactions' AND (NOT has_image OR status <> 'PENDING'))
SELECT p.id AS transaction_id, p.account_id, p.amount, p.broker_time AS pending_since, min(e.broker_time) AS resolved_at
FROM pendings p LEFT JOIN endings e ON e.id = p.id AND e.feed_no > p.feed_no
WHERE p.broker_time + INTERVAL 24 HOUR < (SELECT max(broker_time) FROM change_feed)
GROUP BY ALL HAVING resolved_at IS NULL OR resolved_at > pending_since + INTERVAL 24 HOUR
