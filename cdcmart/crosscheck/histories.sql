-- The customer and account versions that the runs in run_rows leave.
histories AS (
    SELECT *, CASE WHEN id IS NOT NULL THEN lead(run_time) OVER by_run END AS valid_to
    FROM (
        SELECT * FROM run_rows WHERE source_table <> 'transactions'
        QUALIFY id IS NULL OR (first_name, last_name, email, customer_id, account_type, balance) IS DISTINCT FROM
            lag((first_name, last_name, email, customer_id, account_type, balance))
                OVER (PARTITION BY source_table, id ORDER BY run_time)
    )
    WINDOW by_run AS (PARTITION BY source_table, id ORDER BY run_time)
)
