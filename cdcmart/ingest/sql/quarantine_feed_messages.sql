WITH $feed
SELECT topic, msg_partition, msg_offset, reason,
       reason NOT IN ('other_topic', 'no_payload', 'delete', 'no_image') AS quarantined,
       count(*) AS copies, octet_length(msg_value)::INT AS value_bytes
FROM (
    SELECT *, CASE WHEN NOT subscribed THEN 'other_topic'
                   WHEN msg_value IS NULL THEN 'null_value'
                   WHEN text IS NULL THEN 'bad_utf8'
                   WHEN document IS NULL THEN 'bad_json'
                   WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
                   WHEN NOT json_exists(document, '$.payload') THEN 'no_payload'
                   WHEN json_type(document, '$.payload') <> 'OBJECT' THEN 'bad_payload'
                   WHEN json_type(document, '$.payload.after') NOT IN ('NULL', 'OBJECT') THEN 'bad_after'
                   WHEN (document ->> '$.payload.op') = 'd' THEN 'delete'
                   ELSE 'no_image' END AS reason
    FROM feed_rows WHERE NOT lands
)
GROUP BY ALL
