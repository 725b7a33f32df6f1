WITH $landed
SELECT source_table, change_pos, field[2] AS column_name, id AS row_id, file_name
FROM versions, unnest([
    (source_table, 'id', id IS NULL),
    ('customers', 'first_name', first_name IS NULL), ('customers', 'last_name', last_name IS NULL),
    ('customers', 'email', email IS NULL),
    ('accounts', 'customer_id', customer_id IS NULL), ('accounts', 'account_type', account_type IS NULL),
    ('accounts', 'balance', balance IS NULL), ('accounts', 'currency', currency IS NULL),
    ('transactions', 'account_id', account_id IS NULL), ('transactions', 'txn_type', txn_type IS NULL),
    ('transactions', 'amount', amount IS NULL), ('transactions', 'status', status IS NULL)]) AS fields(field)
WHERE field[1] = source_table AND field[3]
