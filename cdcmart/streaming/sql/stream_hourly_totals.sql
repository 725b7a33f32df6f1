WITH $feed
SELECT date_trunc('hour', created) AS hour_start, txn_type, count(*) AS txn_count,
       coalesce(sum(cents), 0)::DOUBLE AS total_amount,
       count(*) FILTER (broker_time >= date_trunc('hour', created) + INTERVAL 1 HOUR) AS delayed_count
FROM new_transactions GROUP BY 1, 2
