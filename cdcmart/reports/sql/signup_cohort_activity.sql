WITH $landed,
cohorts AS (
    SELECT id AS customer_id, date_trunc('month', created)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', created)) AS cohort_size
    FROM customers WHERE created IS NOT NULL
),
active AS (
    SELECT DISTINCT customer_id, date_trunc('week', t.created)::DATE AS week_start
    FROM transactions t JOIN accounts a ON a.id = t.account_id WHERE status = 'COMPLETED' AND t.created IS NOT NULL
)
SELECT cohort_month, this.week_start, cohort_size, count(*) AS active_customers,
       count(earlier.week_start) AS returning_customers, count(*) / cohort_size AS active_share
FROM active this JOIN cohorts USING (customer_id)
LEFT JOIN active earlier ON earlier.customer_id = this.customer_id AND earlier.week_start = this.week_start - 7
GROUP BY 1, 2, 3
