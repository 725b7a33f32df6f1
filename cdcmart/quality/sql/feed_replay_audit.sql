WITH $feed,
judged AS (
    SELECT *,
           lsn IS NOT NULL AND feed_no > min(feed_no) OVER (PARTITION BY source_table, id, lsn) AS is_resent,
           lsn < max(lsn) OVER (PARTITION BY source_table, id ORDER BY feed_no) AS is_stale
    FROM changes
)
SELECT source_table, broker_time::DATE AS feed_date, count(*) AS changes,
       count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'r') AS rereads, count(*) FILTER (op = 'd') AS deletes,
       count(*) FILTER (is_resent) AS resent, count(*) FILTER (is_stale) AS stale, count(DISTINCT id) AS id_count
FROM judged GROUP BY ALL
