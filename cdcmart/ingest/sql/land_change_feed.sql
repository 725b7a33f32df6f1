WITH $feed
SELECT source_table, broker_time::DATE AS landing_date, msg_partition, msg_offset, id AS row_id,
       len([kind FOR kind IN json_type(envelope, '$.after.*') IF kind <> 'NULL'])::INT AS field_count
FROM envelopes, range(copies) WHERE lands
