WITH $landed,
moves AS (
    SELECT id, change_pos, landed_at, status AS to_status,
           lag(status) OVER (PARTITION BY id ORDER BY change_pos) AS from_status
    FROM versions WHERE id IS NOT NULL AND status IS NOT NULL QUALIFY from_status IS DISTINCT FROM to_status
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS id_count,
       median(wait) AS median_wait, max(wait) AS max_wait
FROM (SELECT *, (epoch_us(landed_at) - lag(epoch_us(landed_at)) OVER (PARTITION BY id ORDER BY change_pos)) / 1e6 AS wait
      FROM moves)
GROUP BY ALL
