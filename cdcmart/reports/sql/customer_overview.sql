WITH $landed,
holdings AS (SELECT customer_id, count(*) AS owned, sum(cents) AS held FROM accounts GROUP BY ALL),
completed AS (
    SELECT t.*, a.customer_id, count(*) OVER (PARTITION BY t.account_id) AS on_account
    FROM transactions t JOIN accounts a ON a.id = t.account_id WHERE status = 'COMPLETED'
)
SELECT c.id AS customer_id, email, coalesce(owned, 0) AS account_count, coalesce(held, 0)::DOUBLE AS total_balance,
       count(t.id) AS txn_count,
       coalesce(sum(cents) FILTER (txn_type = 'DEPOSIT'), 0)::DOUBLE AS deposited,
       coalesce(sum(cents) FILTER (txn_type = 'WITHDRAWAL'), 0)::DOUBLE AS withdrawn,
       coalesce(sum(cents) FILTER (txn_type = 'TRANSFER'), 0)::DOUBLE AS sent,
       max(t.created) AS last_activity, first(account_id ORDER BY on_account DESC, account_id) AS main_account
FROM customers c LEFT JOIN holdings h ON h.customer_id = c.id LEFT JOIN completed t ON t.customer_id = c.id
GROUP BY ALL
