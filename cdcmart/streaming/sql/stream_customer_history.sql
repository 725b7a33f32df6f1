WITH $feed,
originals AS (
    SELECT * FROM changes WHERE source_table = 'customers'
    QUALIFY lsn IS NULL OR log_no = min(log_no) OVER (PARTITION BY id, lsn)
),
turns AS (
    SELECT * FROM originals
    QUALIFY (has_image, first_name, last_name, email) IS DISTINCT FROM
        lag((has_image, first_name, last_name, email)) OVER (PARTITION BY id ORDER BY log_no)
)
SELECT id AS customer_id, (count(*) FILTER (has_image) OVER in_log)::INT AS version_no, first_name, last_name, email,
       commit_time AS valid_from, lead(commit_time) OVER in_log AS valid_to,
       lead(CASE WHEN has_image THEN 'changed' ELSE 'deleted' END) OVER in_log AS end_reason
FROM turns WINDOW in_log AS (PARTITION BY id ORDER BY log_no) QUALIFY has_image
