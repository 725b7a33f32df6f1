WITH $landed,
checked AS (
    SELECT t.id, coalesce(t.status, 'COMPLETED') AS status, t.amount, a.customer_id, concat_ws(',',
        CASE WHEN t.amount <= 0 THEN 'amount' END,
        CASE WHEN length(t.txn_type) > 50 OR length(t.status) > 20 THEN 'length' END,
        CASE WHEN t.account_id IS NOT NULL AND a.id IS NULL THEN 'reference' END,
        CASE WHEN t.id IS NULL OR t.account_id IS NULL OR t.txn_type IS NULL OR t.amount IS NULL THEN 'required' END,
        CASE WHEN CASE WHEN t.txn_type = 'TRANSFER'
                       THEN t.related_account_id IS NULL OR t.related_account_id = t.account_id
                       ELSE t.related_account_id IS NOT NULL END THEN 'transfer' END,
        CASE WHEN t.txn_type NOT IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER') THEN 'type' END) AS broken_rules
    FROM versions t LEFT JOIN accounts a ON a.id = t.account_id
    WHERE t.source_table = 'transactions' AND t.place = 1
)
SELECT id AS transaction_id, broken_rules = '' AS accepted, broken_rules, status, amount, customer_id FROM checked
