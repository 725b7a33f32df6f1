WITH $landed
SELECT id AS transaction_id, account_id, related_account_id, txn_type,
       CASE WHEN txn_type IS DISTINCT FROM 'TRANSFER'
            THEN CASE WHEN related_account_id IS NOT NULL THEN 'unexpected_receiver' END
            WHEN related_account_id IS NULL THEN 'missing_receiver'
            WHEN related_account_id = account_id THEN 'self_transfer' END AS problem
FROM transactions WHERE problem IS NOT NULL
