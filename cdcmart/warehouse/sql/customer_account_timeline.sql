WITH $landed, $nightly
SELECT *, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT a.id AS account_id, a.customer_id, a.account_type, c.last_name, c.email, a.midnight AS valid_from
    FROM nightly a
    LEFT JOIN (SELECT * FROM nightly WHERE source_table = 'customers') c
           ON c.id = a.customer_id AND c.midnight = a.midnight
    WHERE a.source_table = 'accounts'
    QUALIFY (a.customer_id, a.account_type, c.last_name, c.email) IS DISTINCT FROM
        lag((a.customer_id, a.account_type, c.last_name, c.email)) OVER (PARTITION BY a.id ORDER BY a.midnight)
)
