WITH $landed
SELECT 'accounts' AS source_table, id AS row_id, coalesce(balance, 0) AS balance,
       coalesce(currency, 'USD') AS currency, NULL AS status,
       (accounts.balance IS NULL)::INT + (accounts.currency IS NULL)::INT AS defaults_used
FROM accounts
UNION ALL
SELECT 'transactions', id, NULL, NULL, coalesce(status, 'COMPLETED'), (status IS NULL)::INT FROM transactions
