SELECT topic, msg_partition, lag(msg_offset) OVER by_offset + 1 AS gap_start, msg_offset - 1 AS gap_end,
       msg_offset - lag(msg_offset) OVER by_offset - 1 AS missing,
       lag(broker_time) OVER by_offset AS time_before, broker_time AS time_after
FROM (SELECT DISTINCT topic, msg_partition, msg_offset, broker_time FROM change_feed)
WINDOW by_offset AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
