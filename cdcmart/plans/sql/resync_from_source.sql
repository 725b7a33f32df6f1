WITH $landed, $differences
SELECT d.*, e.created_at, coalesce(email, account_type, txn_type) AS label,
       coalesce(balance, amount)::VARCHAR::DOUBLE AS money,
       CASE WHEN d.source_table <> 'transactions'
             AND differing_columns IN ('created_at', 'currency', 'created_at,currency')
            THEN TIMESTAMP '2026-03-01' ELSE TIMESTAMP '2026-03-02' END AS written_at
FROM differences d JOIN extract e ON e.source_table = d.source_table AND e.id = d.row_id
