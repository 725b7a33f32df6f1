WITH $landed
SELECT source_table, change_pos, id::VARCHAR AS row_id, coalesce(email, account_type, txn_type) AS label,
       coalesce(balance, amount) AS money, created_at,
       (list_count([id, customer_id, account_id, related_account_id]) + list_count([balance, amount])
        + list_count([first_name, last_name, email, account_type, currency, txn_type, status, created_at])
       )::INT AS filled_fields
FROM landed_rows
