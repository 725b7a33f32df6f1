WITH $landed,
contents AS (
    SELECT source_table, id, change_pos, place,
           CASE WHEN source_table = 'customers' THEN created::VARCHAR ELSE created_at END AS compared,
           (first_name, last_name, email, customer_id, account_type, balance, currency, account_id, txn_type, amount,
            related_account_id, status, created_at) AS content
    FROM versions WHERE id IS NOT NULL
)
SELECT source_table, id AS row_id,
       count(DISTINCT v.content) FILTER (v.compared IS NOT DISTINCT FROM s.compared) AS tied_contents,
       arg_max(v.content IS DISTINCT FROM s.content, v.change_pos) AS outdated,
       s.change_pos AS staged_pos, max(v.change_pos) AS last_pos
FROM contents s JOIN contents v USING (source_table, id) WHERE s.place = 1
GROUP BY ALL HAVING tied_contents > 1 OR outdated
