WITH $feed
SELECT CASE WHEN broker_time < '2026-03-04 12:00' THEN 1 ELSE 2 END AS run_no, source_table,
       broker_time::DATE AS landing_date, msg_partition, count(*) AS landed_rows,
       count(DISTINCT msg_offset) AS distinct_offsets, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM feed_rows WHERE lands GROUP BY ALL
