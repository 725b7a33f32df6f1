WITH $feed
SELECT id AS account_id, customer_id, account_type, balance, currency, created AS created_at, lsn AS last_lsn
FROM (
    SELECT * FROM changes WHERE source_table = 'accounts'
    UNION ALL BY NAME
    SELECT id, customer_id, account_type, balance::VARCHAR::DOUBLE AS balance, currency, created_at AS created,
           true AS has_image, 0 AS log_no
    FROM source_accounts
)
QUALIFY log_no = max(log_no) OVER (PARTITION BY id) AND has_image
