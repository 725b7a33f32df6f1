WITH $landed
SELECT created::DATE AS txn_date, txn_type,
       count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS staged_rows,
       coalesce(sum(cents) FILTER (in_source), 0)::DECIMAL(28, 2) AS source_total,
       coalesce(sum(cents) FILTER (NOT in_source), 0)::DECIMAL(28, 2) AS staged_total,
       (staged_total - source_total)::DECIMAL(28, 2) AS difference,
       source_rows = staged_rows AND source_total = staged_total AS agrees
FROM (SELECT created, txn_type, cents, false AS in_source FROM transactions
      UNION ALL SELECT created_at, txn_type, amount, true FROM source_transactions)
GROUP BY 1, 2
