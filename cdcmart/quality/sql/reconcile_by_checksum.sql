WITH $landed,
extract AS (
    SELECT 'customers' AS source_table, * FROM source_customers
    UNION ALL BY NAME SELECT 'accounts' AS source_table, * FROM source_accounts
    UNION ALL BY NAME SELECT 'transactions' AS source_table, * FROM source_transactions
)
SELECT source_table, id & ~63 AS first_id, id | 63 AS last_id, count(e.id) AS source_rows, count(s.id) AS staged_rows,
       bool_and(
           (s.id, s.first_name, s.last_name, s.email, s.customer_id, s.account_type, s.balance, s.currency,
            s.account_id, s.txn_type, s.amount, s.related_account_id, s.status, s.created)
           IS NOT DISTINCT FROM
           (e.id, e.first_name, e.last_name, e.email, e.customer_id, e.account_type, e.balance::VARCHAR::DOUBLE,
            e.currency, e.account_id, e.txn_type, e.amount::VARCHAR::DOUBLE, e.related_account_id, e.status,
            e.created_at)
       ) AS agrees
FROM staged s FULL JOIN extract e USING (source_table, id)
GROUP BY ALL
