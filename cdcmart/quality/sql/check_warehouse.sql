WITH $landed, $feed, $raw_rows,
tested AS (
    SELECT *, place = 1 AND id IS NOT NULL AS is_staged,
           count(*) FILTER (place = 1 AND id IS NOT NULL) OVER (PARTITION BY source_table, email) AS holders,
           customer_id NOT IN (SELECT id FROM raw_rows WHERE source_table = 'customers' AND id IS NOT NULL) AS no_owner,
           account_id NOT IN (SELECT id FROM raw_rows WHERE source_table = 'accounts' AND id IS NOT NULL) AS no_account,
           MAP {'id': id::VARCHAR, 'first_name': first_name, 'last_name': last_name, 'email': email,
                'customer_id': customer_id::VARCHAR, 'account_type': account_type, 'balance': balance::VARCHAR,
                'currency': currency, 'account_id': account_id::VARCHAR, 'txn_type': txn_type,
                'amount': amount::VARCHAR, 'status': status} AS fields
    FROM raw_rows
),
rules AS (
    SELECT source_table, rule, unnest(columns) AS column_name, bound
    FROM (VALUES
        ('customers', 'required', ['id', 'first_name', 'last_name', 'email'], NULL),
        ('accounts', 'required', ['id', 'customer_id', 'account_type', 'balance', 'currency'], NULL),
        ('transactions', 'required', ['id', 'account_id', 'txn_type', 'amount', 'status'], NULL),
        ('customers', 'length', ['first_name', 'last_name'], 100), ('customers', 'length', ['email'], 255),
        ('accounts', 'length', ['account_type'], 50), ('accounts', 'length', ['currency'], 3),
        ('transactions', 'length', ['txn_type'], 50), ('transactions', 'length', ['status'], 20),
        ('accounts', 'accepted', ['account_type'], NULL), ('transactions', 'accepted', ['txn_type'], NULL),
        ('accounts', 'money', ['balance'], NULL), ('transactions', 'money', ['amount'], NULL),
        ('transactions', 'transfer', ['related_account_id'], NULL), ('customers', 'unique', ['email'], NULL),
        ('accounts', 'reference', ['customer_id'], NULL), ('transactions', 'reference', ['account_id'], NULL)
    ) AS listed(source_table, rule, columns, bound)
),
outcomes AS (
    SELECT source_table, rule, column_name, id, feed_no, fields[column_name] AS value,
           CASE rule
               WHEN 'required' THEN value IS NULL
               WHEN 'length' THEN length(value) > bound
               WHEN 'accepted' THEN CASE source_table WHEN 'accounts' THEN value NOT IN ('CHECKING', 'SAVINGS')
                                         ELSE value NOT IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER') END
               WHEN 'money' THEN regexp_matches(value, '\.\d{3,}$|e-') OR CASE source_table
                   WHEN 'accounts' THEN balance < 0 OR balance >= 1e16 ELSE amount <= 0 OR amount >= 1e16 END
               WHEN 'transfer' THEN CASE WHEN txn_type = 'TRANSFER'
                   THEN related_account_id IS NULL OR related_account_id = account_id
                   ELSE related_account_id IS NOT NULL END
               WHEN 'unique' THEN value IS NOT NULL AND holders > 1
               ELSE value IS NOT NULL AND CASE source_table WHEN 'accounts' THEN no_owner ELSE no_account END
           END AS fails, true AS checked
    FROM rules JOIN tested USING (source_table)
    WHERE is_staged OR rule IN ('required', 'length', 'accepted', 'money')
)
SELECT source_table, rule, column_name, count(checked) AS checked_rows, count(*) FILTER (fails) AS failing_rows,
       count(feed_no) FILTER (fails) AS failing_from_feed, count(DISTINCT id) FILTER (fails) AS failing_ids,
       failing_rows = 0 AS passed
FROM rules LEFT JOIN outcomes USING (source_table, rule, column_name)
GROUP BY source_table, rule, column_name
