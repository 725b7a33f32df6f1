WITH $feed
SELECT id AS transaction_id, account_id, txn_type, amount, status, created::DATE AS txn_date, channel,
       NOT arg_max(has_image, log_no) OVER (PARTITION BY id) AS is_deleted
FROM (
    SELECT * FROM changes WHERE source_table = 'transactions'
    UNION ALL BY NAME
    SELECT id, account_id, txn_type, amount::VARCHAR::DOUBLE AS amount, status, created_at AS created,
           true AS has_image, 0 AS log_no
    FROM source_transactions
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY has_image DESC, log_no DESC) = 1
