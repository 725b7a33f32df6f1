WITH $landed
SELECT source_table, change_pos, field[1] AS column_name, id AS row_id, length(field[2])::INT AS text_length,
       field[3] AS max_length
FROM versions, unnest([
    ('first_name', first_name, 100), ('last_name', last_name, 100), ('email', email, 255),
    ('account_type', account_type, 50), ('currency', currency, 3), ('txn_type', txn_type, 50),
    ('status', status, 20)]) AS fields(field)
WHERE length(field[2]) > field[3]
