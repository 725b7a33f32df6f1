WITH $landed, $nightly
SELECT id AS account_id, (row_number() OVER by_night)::INT AS version_no, customer_id, account_type, balance, currency,
       midnight AS valid_from, lead(midnight) OVER by_night AS valid_to
FROM (
    SELECT * FROM nightly WHERE source_table = 'accounts'
    QUALIFY (customer_id, account_type, balance)
        IS DISTINCT FROM lag((customer_id, account_type, balance)) OVER (PARTITION BY id ORDER BY midnight)
)
WINDOW by_night AS (PARTITION BY id ORDER BY midnight)
