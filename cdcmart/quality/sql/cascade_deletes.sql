WITH $landed, $feed,
deleted AS (SELECT source_table AS name, id FROM changes GROUP BY ALL HAVING NOT arg_max(has_image, log_no)),
chains AS (
    SELECT 'customers' AS source_table, id, id AS customer, NULL AS account, NULL AS txn FROM customers
    UNION ALL SELECT 'accounts', id, customer_id, id, NULL FROM accounts
    UNION ALL SELECT 'transactions', t.id, a.customer_id, t.account_id, t.id
              FROM transactions t LEFT JOIN accounts a ON a.id = t.account_id
),
causes AS (
    SELECT source_table, id,
           CASE WHEN customer IN (SELECT id FROM deleted WHERE name = 'customers') THEN 'customer'
                WHEN account IN (SELECT id FROM deleted WHERE name = 'accounts') THEN 'account'
                WHEN txn IN (SELECT id FROM deleted WHERE name = 'transactions') THEN 'transaction' END AS cause
    FROM chains
)
SELECT source_table, id AS row_id, cause, count(*) AS versions_removed
FROM causes JOIN versions USING (source_table, id) WHERE cause IS NOT NULL GROUP BY ALL
