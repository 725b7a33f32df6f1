WITH $landed, $three_runs, $run_facts,
first_run AS (SELECT * FROM run_facts WHERE run_time = '2026-02-01' AND id IS NOT NULL),
second_run AS (
    SELECT * FROM (
        SELECT * FROM first_run UNION ALL
        SELECT run_facts.* FROM run_facts, (SELECT max(created) AS latest FROM first_run)
        WHERE run_time = '2026-02-15' AND id IS NOT NULL AND (latest IS NULL OR created > latest - INTERVAL 72 HOUR)
    ) QUALIFY run_time = max(run_time) OVER (PARTITION BY id)
)
SELECT id AS transaction_id, account_id, customer_id, amount, status, created AS transaction_time,
       run_time AS load_timestamp
FROM (
    SELECT * FROM second_run UNION ALL
    SELECT run_facts.* FROM run_facts, (SELECT max(created) AS latest FROM second_run)
    WHERE run_time = '2026-03-01' AND id IS NOT NULL AND (latest IS NULL OR created > latest - INTERVAL 72 HOUR)
) QUALIFY run_time = max(run_time) OVER (PARTITION BY id)
