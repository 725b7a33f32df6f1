WITH $landed,
cells AS (
    SELECT id, change_pos, landed_at, unnest(['first_name', 'last_name', 'email']) AS column_name,
           unnest([first_name, last_name, email]) AS cell
    FROM versions WHERE source_table = 'customers' AND id IS NOT NULL
)
SELECT id AS customer_id, change_pos, column_name, lag(cell) OVER in_order AS old_value, cell AS new_value, landed_at,
       change_pos > min(change_pos) OVER (PARTITION BY id, column_name, cell) AS is_revert
FROM cells WINDOW in_order AS (PARTITION BY id, column_name ORDER BY change_pos)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
