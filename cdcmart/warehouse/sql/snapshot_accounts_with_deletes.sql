WITH $feed,
account_changes AS (SELECT * FROM changes WHERE source_table = 'accounts'),
nights AS (SELECT DISTINCT greatest(broker_time::DATE + 1, DATE '2026-03-02')::TIMESTAMP AS run_time FROM account_changes),
states AS (
    SELECT id, TIMESTAMP '2026-03-01 06:00' AS run_time, true AS has_image, customer_id, account_type,
           balance::VARCHAR::DOUBLE AS balance, currency
    FROM source_accounts
    UNION ALL
    SELECT id, run_time, has_image, customer_id, account_type, balance, currency
    FROM account_changes JOIN nights ON broker_time < run_time
    QUALIFY log_no = max(log_no) OVER (PARTITION BY id, run_time)
),
turns AS (
    SELECT * FROM states
    QUALIFY (has_image, customer_id, account_type, balance) IS DISTINCT FROM
        lag((has_image, customer_id, account_type, balance)) OVER (PARTITION BY id ORDER BY run_time)
)
SELECT id AS account_id, customer_id, account_type, balance, currency, run_time AS valid_from,
       lead(run_time) OVER by_run AS valid_to,
       lead(CASE WHEN has_image THEN 'changed' ELSE 'deleted' END) OVER by_run AS end_reason
FROM turns WINDOW by_run AS (PARTITION BY id ORDER BY run_time) QUALIFY has_image
