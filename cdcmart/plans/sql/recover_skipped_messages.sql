WITH $landed, $feed,
all_rows AS (
    SELECT *, bool_or(wrapped IS NOT FALSE) OVER (PARTITION BY source_table, id) AS known_before,
           row_number() OVER (
               PARTITION BY source_table, id
               ORDER BY CASE WHEN source_table = 'customers' THEN created END DESC NULLS FIRST,
                        CASE WHEN source_table <> 'customers' THEN created_at END DESC NULLS FIRST,
                        feed_no DESC NULLS LAST, change_pos DESC) = 1 AS is_staged
    FROM (SELECT * FROM versions UNION ALL BY NAME SELECT * FROM envelopes WHERE has_image)
)
SELECT source_table, msg_partition, msg_offset, broker_time::DATE AS landing_date, id AS row_id,
       CASE WHEN id IS NULL THEN 'no_id' WHEN NOT is_staged THEN 'superseded'
            WHEN NOT known_before THEN 'added' ELSE 'replaced' END AS outcome
FROM all_rows WHERE NOT wrapped
