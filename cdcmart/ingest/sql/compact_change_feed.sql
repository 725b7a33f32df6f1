SELECT topic, msg_partition, msg_offset, msg_key, broker_time, octet_length(msg_value)::INT AS value_bytes,
       CASE WHEN msg_key IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY topic, msg_key) - 1 END AS superseded
FROM (SELECT DISTINCT * FROM change_feed)
QUALIFY msg_key IS NULL OR (msg_value IS NOT NULL AND row_number() OVER (
    PARTITION BY topic, msg_key ORDER BY broker_time DESC, msg_partition DESC, msg_offset DESC) = 1)
