WITH $landed,
activity AS (
    SELECT party AS id, max(created) AS last_activity
    FROM transactions, unnest([account_id, CASE WHEN txn_type = 'TRANSFER' THEN related_account_id END]) AS parties(party)
    WHERE status = 'COMPLETED' GROUP BY party
)
SELECT id AS account_id, customer_id, balance, last_activity,
       (DATE '2026-03-01' - coalesce(last_activity, created)::DATE)::INT AS idle_days
FROM accounts LEFT JOIN activity USING (id)
WHERE coalesce(coalesce(last_activity, created) < '2026-01-30', true)
