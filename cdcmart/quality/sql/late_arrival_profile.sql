WITH $landed,
arrivals AS (SELECT id, min(landed_at) AS first_landed FROM landed_transactions GROUP BY id),
delays AS (
    SELECT greatest(date_diff('day', created::DATE, first_landed::DATE), 0) AS days_late,
           count(*) AS transactions, coalesce(sum(cents), 0)::VARCHAR::DOUBLE AS total_amount
    FROM transactions JOIN arrivals USING (id)
    WHERE created IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(transactions) OVER (ORDER BY days_late) / sum(transactions) OVER () AS share_landed FROM delays
