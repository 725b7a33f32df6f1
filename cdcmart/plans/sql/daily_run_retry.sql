WITH $landed, $three_runs, $histories, $run_facts, $watermark_facts,
owners AS (SELECT id AS customer_id, count(*) AS owned FROM histories WHERE source_table = 'customers' GROUP BY ALL),
parts AS (
    SELECT id AS account_id, 1 AS version, valid_to IS NULL AS is_open, NULL AS cents,
           CASE WHEN valid_to IS NULL AND id IS NOT NULL THEN owned END AS owned
    FROM histories LEFT JOIN owners USING (customer_id) WHERE source_table = 'accounts'
    UNION ALL
    SELECT account_id, NULL, false, cents, NULL FROM facts
)
SELECT account_id::VARCHAR AS account_id, count(version) AS version_count, count(*) FILTER (is_open) AS open_versions,
       count(*) - count(version) AS fact_rows, coalesce(sum(cents), 0)::DOUBLE AS fact_amount,
       coalesce(max(owned), 0) AS owner_versions
FROM parts GROUP BY ALL
