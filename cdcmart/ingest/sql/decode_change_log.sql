WITH $feed
SELECT source_table, msg_partition, msg_offset, id AS row_id, op, NOT has_image AS is_delete, wrapped, lsn, commit_time
FROM changes
