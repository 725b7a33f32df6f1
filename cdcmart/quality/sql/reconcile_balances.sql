WITH $landed, $entries,
balances AS (
    SELECT id AS account_id, arg_min(cents, change_pos) AS opening, arg_max(cents, change_pos) AS closing
    FROM versions WHERE id IS NOT NULL AND balance IS NOT NULL GROUP BY id
)
SELECT account_id, opening::DOUBLE AS first_balance, closing::DOUBLE AS last_balance, count(signed) AS entry_count,
       coalesce(sum(signed), 0)::DOUBLE AS net_movement,
       (closing - opening - coalesce(sum(signed), 0))::DOUBLE AS unexplained, unexplained = 0 AS balanced
FROM balances LEFT JOIN entries USING (account_id) GROUP BY account_id, opening, closing
