-- Customers and accounts as staged at every midnight up to the one after their last landing.
midnights AS (
    SELECT unnest(generate_series(min(landed_at)::DATE + 1, max(landed_at)::DATE + 1, INTERVAL 1 DAY)) AS midnight
    FROM versions WHERE source_table <> 'transactions'
),
nightly AS (
    SELECT source_table, midnight, id, customer_id, account_type, balance, cents, currency, last_name, email
    FROM versions JOIN midnights ON landed_at < midnight
    WHERE source_table <> 'transactions' AND id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY source_table, id, midnight)
)
