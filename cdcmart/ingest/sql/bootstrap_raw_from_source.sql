SELECT source_table, id AS row_id, coalesce(customer_id, account_id) AS parent_id,
       coalesce(email, account_type, txn_type) AS label, coalesce(balance, amount)::VARCHAR::DOUBLE AS money,
       strftime(created_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS created_at
FROM (SELECT 'customers' AS source_table, * FROM source_customers
      UNION ALL BY NAME SELECT 'accounts' AS source_table, * FROM source_accounts
      UNION ALL BY NAME SELECT 'transactions' AS source_table, * FROM source_transactions)
