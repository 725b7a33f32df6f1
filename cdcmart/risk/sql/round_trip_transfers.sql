WITH $landed,
paid AS (
    SELECT * FROM transactions
    WHERE txn_type = 'TRANSFER' AND status = 'COMPLETED' AND amount > 0 AND account_id <> related_account_id
)
SELECT t.id AS transaction_id, t.account_id, t.related_account_id, t.amount, r.id AS return_id,
       r.amount AS return_amount, (epoch_us(r.created) - epoch_us(t.created)) / 1e6 AS gap_seconds
FROM paid t JOIN paid r ON r.account_id = t.related_account_id AND r.related_account_id = t.account_id
WHERE r.created > t.created AND r.created <= t.created + INTERVAL 48 HOUR
  AND r.cents * 10 >= t.cents * 9 AND r.cents <= t.cents
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY r.created, r.id) = 1
