WITH $feed,
marked AS (
    SELECT *, created > lag(created) OVER (PARTITION BY account_id ORDER BY created) + INTERVAL 30 MINUTE AS starts
    FROM new_transactions WHERE account_id IS NOT NULL
)
SELECT account_id, min(created) AS session_start, max(created) AS session_end, count(*) AS txn_count,
       coalesce(sum(cents), 0)::DOUBLE AS total_amount
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY account_id ORDER BY created) AS session_no FROM marked)
GROUP BY account_id, session_no
