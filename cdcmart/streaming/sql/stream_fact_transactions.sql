WITH $feed
SELECT t.id AS transaction_id, t.account_id, a.customer_id, c.email, t.amount, t.status,
       t.txn_type AS transaction_type, t.created AS transaction_time
FROM changes t LEFT JOIN source_accounts a ON a.id = t.account_id LEFT JOIN source_customers c ON c.id = a.customer_id
WHERE source_table = 'transactions'
QUALIFY log_no = max(log_no) OVER (PARTITION BY t.id) AND has_image
