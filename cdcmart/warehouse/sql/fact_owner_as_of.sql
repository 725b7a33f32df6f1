WITH $landed, $nightly
SELECT t.id AS transaction_id, t.account_id, t.created AS transaction_time, n.id IS NOT NULL AS version_found,
       n.customer_id AS owner_then, n.account_type AS type_then, n.balance AS balance_then, a.customer_id AS owner_now
FROM transactions t
ASOF LEFT JOIN (SELECT * FROM nightly WHERE source_table = 'accounts') n
            ON n.id = t.account_id AND t.created >= n.midnight
LEFT JOIN accounts a ON a.id = t.account_id
