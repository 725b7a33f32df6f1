WITH $landed,
totals AS (
    SELECT date_trunc('month', t.created)::DATE AS month_start, txn_type, customer_id, count(*) AS txn_count,
           sum(t.cents) AS moved
    FROM transactions t JOIN accounts a ON a.id = t.account_id
    WHERE status = 'COMPLETED' AND t.created IS NOT NULL AND amount IS NOT NULL AND customer_id IS NOT NULL
      AND txn_type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER')
    GROUP BY ALL
)
SELECT month_start, txn_type, (row_number() OVER (board ORDER BY moved DESC, customer_id))::INT AS place, customer_id,
       txn_count, moved::DOUBLE AS total_amount, moved::DOUBLE / nullif(sum(moved) OVER board, 0)::DOUBLE AS share
FROM totals WINDOW board AS (PARTITION BY month_start, txn_type) QUALIFY place <= 10
