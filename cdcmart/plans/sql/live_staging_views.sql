WITH $landed, $feed, $raw_rows,
loads(load_no) AS (VALUES (1), (2), (3)),
names(source_table) AS (VALUES ('customers'), ('accounts'), ('transactions')),
arrivals AS (
    SELECT source_table, CASE WHEN landed_at < '2026-02-15' THEN 1 ELSE 2 END AS first_load FROM landed_rows
    UNION ALL SELECT source_table, 3 FROM feed_rows WHERE lands
),
views AS (
    SELECT * FROM raw_rows
    JOIN loads ON load_no >= CASE WHEN landed_at < '2026-02-15' THEN 1 WHEN feed_no IS NULL THEN 2 ELSE 3 END
    QUALIFY place = min(place) OVER (PARTITION BY source_table, id, load_no)
)
SELECT g.load_no, g.source_table,
       (SELECT count(*) FROM arrivals a WHERE a.source_table = g.source_table AND first_load <= g.load_no) AS raw_rows,
       count(place) AS staged_rows,
       count(DISTINCT CASE g.source_table WHEN 'customers' THEN email WHEN 'accounts' THEN account_type
                      ELSE status END) AS label_count,
       CASE WHEN g.source_table <> 'customers' THEN coalesce(sum(cents), 0)::DOUBLE END AS money_total,
       max(created) AS latest_time
FROM (SELECT * FROM loads, names) g LEFT JOIN views USING (load_no, source_table)
GROUP BY g.load_no, g.source_table
