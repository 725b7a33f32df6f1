WITH $landed,
children AS (
    SELECT s.source_table, s.id AS row_id, coalesce(s.customer_id, s.account_id) AS parent_id,
           min(v.landed_at) AS child_landed
    FROM staged s JOIN versions v ON v.source_table = s.source_table AND v.id = s.id
     AND coalesce(v.customer_id, v.account_id) = coalesce(s.customer_id, s.account_id)
    GROUP BY ALL
),
parents AS (
    SELECT CASE source_table WHEN 'customers' THEN 'accounts' WHEN 'accounts' THEN 'transactions' END AS source_table,
           id AS parent_id, min(landed_at) AS parent_landed
    FROM versions GROUP BY ALL
)
SELECT source_table, row_id, parent_id, CASE WHEN parent_landed IS NULL THEN 'missing' ELSE 'late' END AS problem,
       child_landed, parent_landed
FROM children LEFT JOIN parents USING (source_table, parent_id)
WHERE parent_landed IS NULL OR parent_landed > child_landed
