-- Each run's staged transactions with their owner at the time.
run_facts AS (
    SELECT t.id, t.account_id, a.customer_id, t.amount, t.cents, t.related_account_id, t.status, t.txn_type,
           t.created, t.run_time
    FROM run_rows t
    LEFT JOIN (SELECT * FROM run_rows WHERE source_table = 'accounts') a
           ON a.id = t.account_id AND a.run_time = t.run_time
    WHERE t.source_table = 'transactions'
)
