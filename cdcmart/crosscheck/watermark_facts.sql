-- What each run takes from run_facts past the watermark, and the facts that are left in the end.
watermarks AS (
    SELECT run_time, row_number() OVER (ORDER BY run_time) = 1 AS is_first,
           CASE WHEN first_value(latest) OVER (ORDER BY run_time) IS NOT NULL
                THEN max(latest) OVER (ORDER BY run_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           END AS watermark
    FROM (SELECT run_time, max(created) AS latest FROM runs LEFT JOIN run_facts USING (run_time) GROUP BY ALL)
),
taken AS (SELECT run_facts.* FROM run_facts JOIN watermarks USING (run_time) WHERE is_first OR created > watermark),
facts AS (SELECT * FROM taken QUALIFY id IS NULL OR run_time = max(run_time) OVER (PARTITION BY id))
