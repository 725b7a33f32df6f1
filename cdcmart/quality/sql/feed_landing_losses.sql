WITH $feed,
last_changes AS (SELECT * FROM changes QUALIFY log_no = max(log_no) OVER (PARTITION BY source_table, id)),
last_landed AS (
    SELECT * FROM changes WHERE lands QUALIFY feed_no = max(feed_no) OVER (PARTITION BY source_table, id)
)
SELECT source_table, id AS row_id,
       CASE WHEN NOT c.has_image THEN 'delete'
            WHEN l.log_no = c.log_no OR l.lsn = c.lsn THEN NULL
            WHEN NOT c.wrapped THEN 'bare_envelope'
            ELSE 'overtaken' END AS cause,
       c.lsn AS last_lsn, l.lsn AS landed_lsn
FROM last_changes c LEFT JOIN last_landed l USING (source_table, id)
WHERE cause IS NOT NULL
