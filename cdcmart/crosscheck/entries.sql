-- The signed entries of completed transactions.
entries AS (
    SELECT account_id, id, 1 AS leg, created, cents, txn_type = 'DEPOSIT' AS adds,
           CASE WHEN txn_type = 'DEPOSIT' THEN cents ELSE -cents END AS signed
    FROM transactions
    WHERE status = 'COMPLETED' AND amount IS NOT NULL AND account_id IS NOT NULL
      AND txn_type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER')
    UNION ALL
    SELECT related_account_id, id, 2, created, cents, true, cents
    FROM transactions
    WHERE status = 'COMPLETED' AND amount IS NOT NULL AND related_account_id IS NOT NULL AND txn_type = 'TRANSFER'
)
