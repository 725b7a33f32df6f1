-- The extract, and the ids on which the staged rows disagree with it.
extract AS (
    SELECT 'customers' AS source_table, * FROM source_customers
    UNION ALL BY NAME SELECT 'accounts' AS source_table, * FROM source_accounts
    UNION ALL BY NAME SELECT 'transactions' AS source_table, * FROM source_transactions
),
differences AS (
    SELECT source_table, id AS row_id,
           CASE WHEN s.id IS NULL THEN 'missing' WHEN e.id IS NULL THEN 'extra' ELSE 'different' END AS problem,
           CASE WHEN problem = 'different' THEN concat_ws(',',
               CASE WHEN s.account_id IS DISTINCT FROM e.account_id THEN 'account_id' END,
               CASE WHEN s.account_type IS DISTINCT FROM e.account_type THEN 'account_type' END,
               CASE WHEN s.amount IS DISTINCT FROM e.amount::VARCHAR::DOUBLE THEN 'amount' END,
               CASE WHEN s.balance IS DISTINCT FROM e.balance::VARCHAR::DOUBLE THEN 'balance' END,
               CASE WHEN s.created IS DISTINCT FROM e.created_at THEN 'created_at' END,
               CASE WHEN s.currency IS DISTINCT FROM e.currency THEN 'currency' END,
               CASE WHEN s.customer_id IS DISTINCT FROM e.customer_id THEN 'customer_id' END,
               CASE WHEN s.email IS DISTINCT FROM e.email THEN 'email' END,
               CASE WHEN s.first_name IS DISTINCT FROM e.first_name THEN 'first_name' END,
               CASE WHEN s.last_name IS DISTINCT FROM e.last_name THEN 'last_name' END,
               CASE WHEN s.related_account_id IS DISTINCT FROM e.related_account_id THEN 'related_account_id' END,
               CASE WHEN s.status IS DISTINCT FROM e.status THEN 'status' END,
               CASE WHEN s.txn_type IS DISTINCT FROM e.txn_type THEN 'txn_type' END) END AS differing_columns
    FROM staged s FULL JOIN extract e USING (source_table, id)
    WHERE differing_columns IS DISTINCT FROM ''
)
