WITH $landed, $nightly, $entries,
months AS (
    SELECT id AS account_id, date_trunc('month', midnight::DATE - 1)::DATE AS month_start, count(*)::INT AS day_count,
           arg_max(coalesce(cents, 0), midnight)::DOUBLE AS closing_balance,
           sum(coalesce(cents, 0))::DOUBLE / count(*) AS average_balance
    FROM nightly
    WHERE source_table = 'accounts' AND midnight::DATE - 1 <= (SELECT max(landed_at) FROM landed_accounts)
    GROUP BY ALL
)
SELECT m.*, coalesce(sum(cents) FILTER (adds), 0)::DOUBLE AS money_in,
       coalesce(sum(cents) FILTER (NOT adds), 0)::DOUBLE AS money_out
FROM months m LEFT JOIN entries e ON e.account_id = m.account_id AND date_trunc('month', e.created) = m.month_start
GROUP BY ALL
