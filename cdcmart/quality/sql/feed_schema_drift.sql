WITH $feed,
images AS (SELECT *, count(*) OVER (PARTITION BY source_table) AS all_images FROM envelopes WHERE has_image),
fields AS (
    SELECT source_table, broker_time, all_images, unnest(json_keys(envelope, '$.after')) AS field_name,
           unnest(json_type(envelope, '$.after.*')) AS kind
    FROM images
)
SELECT source_table, field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, count(*) / max(all_images) AS share,
       min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       field_name IN ('id', 'created_at') OR field_name IN CASE source_table
           WHEN 'customers' THEN ['first_name', 'last_name', 'email']
           WHEN 'accounts' THEN ['customer_id', 'account_type', 'balance', 'currency']
           ELSE ['account_id', 'txn_type', 'amount', 'related_account_id', 'status'] END AS declared
FROM fields GROUP BY ALL
