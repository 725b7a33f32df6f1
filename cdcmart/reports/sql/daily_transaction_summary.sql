WITH $landed
SELECT (3 - bit_count(grouping(txn_date, account_type, txn_type)))::INT AS level, txn_date, account_type, txn_type,
       count(*) AS txn_count, count(*) FILTER (status = 'COMPLETED') AS completed_count,
       coalesce(sum(t.cents) FILTER (status = 'COMPLETED'), 0)::DOUBLE AS completed_amount,
       count(DISTINCT account_id) AS account_count
FROM (SELECT *, created::DATE AS txn_date FROM transactions) t LEFT JOIN accounts a ON a.id = t.account_id
GROUP BY ROLLUP (txn_date, account_type, txn_type)
