-- The feed's rows as JSON, the typed envelopes of its distinct messages, and the changes among them.
feed_rows AS (
    SELECT *, split_part(topic, '.', -1) AS source_table,
           topic IN ('bank.public.customers', 'bank.public.accounts', 'bank.public.transactions') AS subscribed,
           CASE WHEN json_valid(text) THEN text::JSON END AS document,
           subscribed AND coalesce(len(json_keys(document, '$.payload.after')) > 0, false) AS lands
    FROM (SELECT *, try(decode(msg_value)) AS text FROM change_feed)
),
envelope_values AS (
    SELECT source_table, msg_partition, msg_offset, broker_time, lands, count(*) AS copies,
           json_exists(any_value(document), '$.payload') AS wrapped,
           CASE WHEN wrapped THEN any_value(document) -> '$.payload' ELSE any_value(document) END AS envelope
    FROM feed_rows WHERE subscribed AND json_type(document) = 'OBJECT'
    GROUP BY 1, 2, 3, 4, 5
),
envelope_fields AS (
    SELECT *,
           coalesce(len(json_keys(envelope, '$.after')) > 0, false) AS has_image,
           [CASE WHEN json_type(j) IN ('BIGINT', 'UBIGINT') OR regexp_full_match(j::VARCHAR, '"[0-9]+"')
                 THEN try_cast(j ->> '$' AS BIGINT)
                 WHEN json_type(j) = 'DOUBLE' AND try_cast(j AS DOUBLE) % 1 = 0
                 THEN try_cast(try_cast(j AS DOUBLE) AS BIGINT) END
            FOR j IN json_extract(envelope, ['$.after.id', '$.before.id', '$.source.lsn', '$.source.ts_ms',
                '$.after.customer_id', '$.after.account_id', '$.after.related_account_id'])] AS ids,
           [CASE WHEN json_type(j) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR regexp_full_match(j::VARCHAR, '"-?[0-9]+(\.[0-9]+)?"') THEN try_cast(j ->> '$' AS DOUBLE) END
            FOR j IN json_extract(envelope, ['$.after.balance', '$.after.amount'])] AS sums,
           [CASE WHEN json_type(j) = 'VARCHAR' THEN j ->> '$' END
            FOR j IN json_extract(envelope, ['$.op', '$.after.first_name', '$.after.last_name', '$.after.email',
                '$.after.account_type', '$.after.currency', '$.after.txn_type', '$.after.status',
                '$.after.channel', '$.after.created_at'])] AS texts
    FROM envelope_values
),
envelopes AS (
    SELECT * EXCLUDE (ids, sums, texts),
           CASE WHEN has_image THEN ids[1] WHEN texts[1] = 'd' THEN ids[2] END AS id,
           ids[3] AS lsn, try(epoch_ms(ids[4])) AS commit_time,
           ids[5] AS customer_id, ids[6] AS account_id, ids[7] AS related_account_id,
           sums[1] AS balance, sums[2] AS amount, coalesce(sums[2], sums[1])::VARCHAR::DECIMAL(38, 2) AS cents,
           texts[1] AS op, texts[2] AS first_name, texts[3] AS last_name, texts[4] AS email,
           texts[5] AS account_type, texts[6] AS currency, texts[7] AS txn_type, texts[8] AS status,
           texts[9] AS channel, texts[10] AS created_at,
           try_cast(regexp_extract(texts[10],
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)$', 1)
               AS TIMESTAMP) AS created,
           row_number() OVER (ORDER BY broker_time, msg_partition, msg_offset) AS feed_no,
           row_number() OVER (ORDER BY ids[3] NULLS FIRST, broker_time, msg_partition, msg_offset) AS log_no
    FROM envelope_fields
),
changes AS (SELECT * FROM envelopes WHERE id IS NOT NULL),
new_transactions AS (
    SELECT * FROM changes
    WHERE source_table = 'transactions' AND op = 'c'
      AND created BETWEEN broker_time - INTERVAL 24 HOUR AND broker_time + INTERVAL 24 HOUR
    QUALIFY feed_no = min(feed_no) OVER (PARTITION BY id, created)
)
