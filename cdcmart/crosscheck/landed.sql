-- Distinct landed rows with their time, cent-rounded money and staging rank, and the staged rows.
landed_rows AS (
    SELECT *,
           try_cast(regexp_extract(created_at,
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)$', 1)
               AS TIMESTAMP) AS created,
           coalesce(balance, amount)::VARCHAR::DECIMAL(38, 2) AS cents
    FROM (SELECT 'customers' AS source_table, * FROM landed_customers
          UNION ALL BY NAME SELECT 'accounts' AS source_table, * FROM landed_accounts
          UNION ALL BY NAME SELECT 'transactions' AS source_table, * FROM landed_transactions)
),
versions AS (
    SELECT *, row_number() OVER (
               PARTITION BY source_table, id
               ORDER BY CASE WHEN source_table = 'customers' THEN created END DESC NULLS FIRST,
                        CASE WHEN source_table <> 'customers' THEN created_at END DESC NULLS FIRST,
                        change_pos DESC) AS place
    FROM (SELECT DISTINCT * FROM landed_rows)
),
staged AS (SELECT * FROM versions WHERE place = 1 AND id IS NOT NULL),
customers AS (SELECT id, first_name, last_name, email, created FROM staged WHERE source_table = 'customers'),
accounts AS (
    SELECT id, customer_id, account_type, balance, cents, currency, created
    FROM staged WHERE source_table = 'accounts'
),
transactions AS (
    SELECT id, account_id, txn_type, amount, cents, related_account_id, status, created
    FROM staged WHERE source_table = 'transactions'
)
