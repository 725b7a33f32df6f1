-- The distinct raw rows of the landed history and the feed, with their staging rank among both.
raw_rows AS (
    SELECT * EXCLUDE (place), row_number() OVER (
               PARTITION BY source_table, id
               ORDER BY CASE WHEN source_table = 'customers' THEN created END DESC NULLS FIRST,
                        CASE WHEN source_table <> 'customers' THEN created_at END DESC NULLS FIRST,
                        feed_no DESC NULLS LAST, change_pos DESC) AS place
    FROM (SELECT * FROM versions UNION ALL BY NAME SELECT * FROM envelopes WHERE lands)
)
