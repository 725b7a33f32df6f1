WITH $landed, $three_runs, $histories,
held AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *,
           (first_name IS NOT NULL)::INT + (last_name IS NOT NULL)::INT + (email IS NOT NULL)::INT AS filled
    FROM (SELECT unnest(['landing', 'raw']) AS store, id, first_name, last_name, email, landed_at::DATE AS held_date
          FROM landed_customers
          UNION ALL
          SELECT unnest(['history', 'mart']), id, first_name, last_name, email, run_time::DATE
          FROM histories WHERE source_table = 'customers')
),
requested AS (
    SELECT DISTINCT id, email FROM landed_customers ANTI JOIN source_customers USING (id) WHERE id IS NOT NULL
),
owned AS (
    SELECT id AS customer_id, row_no FROM held JOIN requested USING (id)
    UNION
    SELECT requested.id, row_no FROM held JOIN requested USING (email) WHERE held.id IS NULL AND email <> ''
),
totals AS (
    SELECT store, count(*) AS store_rows,
           sum(CASE WHEN row_no IN (SELECT row_no FROM owned) THEN 0 ELSE filled END)::BIGINT AS values_left
    FROM held GROUP BY store
)
SELECT customer_id, store, held_date, count(*) AS rows_found, sum(filled)::BIGINT AS values_erased,
       store_rows, values_left
FROM owned JOIN held USING (row_no) JOIN totals USING (store)
GROUP BY ALL
