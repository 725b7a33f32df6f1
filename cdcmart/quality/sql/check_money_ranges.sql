WITH $landed
SELECT source_table, change_pos, rule[1] AS rule, id AS row_id, money
FROM (SELECT *, coalesce(balance, amount) AS money FROM versions), unnest([
    ('negative_balance', balance < 0), ('non_positive_amount', amount <= 0), ('too_large', abs(money) >= 1e16),
    ('sub_cent', regexp_matches(money::VARCHAR, '\.\d{3,}$|e-'))]) AS rules(rule)
WHERE rules.rule[2]
