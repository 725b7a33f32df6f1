WITH $landed
SELECT CASE source_table WHEN 'accounts' THEN 'account_type' ELSE 'txn_type' END AS column_name,
       coalesce(account_type, txn_type) AS bad_value, count(*) AS row_count, count(DISTINCT id) AS id_count,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM versions
WHERE account_type NOT IN ('SAVINGS', 'CHECKING') OR txn_type NOT IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER')
GROUP BY ALL
