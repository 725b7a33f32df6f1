-- What each of the three replayed runs stages, the null id included.
runs(run_time, sees_before) AS (
    VALUES (TIMESTAMP '2026-02-01', TIMESTAMP '2026-02-01'),
           (TIMESTAMP '2026-02-15', TIMESTAMP '2026-02-15'),
           (TIMESTAMP '2026-03-01', TIMESTAMP 'infinity')
),
run_rows AS (
    SELECT * FROM versions JOIN runs ON landed_at < sees_before
    QUALIFY place = min(place) OVER (PARTITION BY source_table, id, run_time)
)
