WITH $feed
SELECT source_table, msg_partition, msg_offset, broker_time, id AS row_id, lsn, op
FROM changes
QUALIFY lsn IS NULL OR coalesce(
    broker_time > lag(broker_time) OVER (PARTITION BY source_table, id, lsn ORDER BY feed_no) + INTERVAL 72 HOUR, true)
