WITH $landed
SELECT id AS transaction_id, lag(id) OVER alike AS previous_id, account_id, amount,
       (epoch_us(created) - lag(epoch_us(created)) OVER alike) / 1e6 AS gap_seconds
FROM transactions WHERE account_id IS NOT NULL AND amount IS NOT NULL AND created IS NOT NULL
WINDOW alike AS (PARTITION BY account_id, txn_type, amount, related_account_id ORDER BY created, id)
QUALIFY gap_seconds <= 60
