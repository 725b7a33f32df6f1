WITH $landed,
calendar AS (
    SELECT source_table, day::DATE AS landing_date
    FROM (SELECT unnest(generate_series(min(landed_at)::DATE, max(landed_at)::DATE, INTERVAL 1 DAY)) AS day
          FROM landed_rows), (VALUES ('customers'), ('accounts'), ('transactions')) AS names(source_table)
),
per_file AS (
    SELECT source_table, landed_at::DATE AS landing_date, file_name, count(DISTINCT change_pos) AS size,
           count(*) AS copies
    FROM landed_rows GROUP BY ALL
),
waits AS (
    SELECT source_table AS name, landed_at,
           (epoch_us(landed_at) - epoch_us(lag(landed_at) OVER (PARTITION BY source_table ORDER BY landed_at))) / 1e6 AS wait
    FROM (SELECT DISTINCT source_table, landed_at FROM landed_rows)
)
SELECT source_table, landing_date, coalesce(sum(size), 0)::BIGINT AS row_count,
       coalesce(sum(copies - size), 0)::BIGINT AS repeated_rows, count(file_name) AS files,
       count(*) FILTER (size < 50) AS short_files,
       (SELECT max(landed_at) FROM waits WHERE name = source_table AND landed_at::DATE <= landing_date) AS last_landed,
       (SELECT max(wait) FROM waits WHERE name = source_table AND landed_at::DATE = landing_date) AS longest_wait
FROM calendar LEFT JOIN per_file USING (source_table, landing_date)
GROUP BY source_table, landing_date
