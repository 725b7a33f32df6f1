WITH $landed
SELECT least(s.customer_id, r.customer_id) AS customer_a, greatest(s.customer_id, r.customer_id) AS customer_b,
       count(*) AS transfers,
       coalesce(sum(t.cents) FILTER (s.customer_id < r.customer_id), 0)::DOUBLE AS a_to_b,
       coalesce(sum(t.cents) FILTER (s.customer_id > r.customer_id), 0)::DOUBLE AS b_to_a,
       sum(CASE WHEN s.customer_id < r.customer_id THEN t.cents ELSE -t.cents END)::DOUBLE AS net_amount
FROM transactions t JOIN accounts s ON s.id = t.account_id JOIN accounts r ON r.id = t.related_account_id
WHERE txn_type = 'TRANSFER' AND status = 'COMPLETED' AND amount IS NOT NULL AND s.customer_id <> r.customer_id
GROUP BY ALL
