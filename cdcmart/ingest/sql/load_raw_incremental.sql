WITH $landed
SELECT source_table, file_name,
       CASE WHEN landed_at < '2026-02-01' THEN 1 WHEN landed_at < '2026-02-15' THEN 2 ELSE 3 END AS load_no,
       count(*) AS row_count, count(*) - count(id) AS null_ids,
       min(change_pos) AS first_pos, max(change_pos) AS last_pos
FROM landed_rows GROUP BY ALL
