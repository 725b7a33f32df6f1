WITH $landed, $nightly
SELECT midnight::DATE - 1 AS balance_date, account_type, currency, count(*) AS account_count,
       count(*) FILTER (balance > 0) AS funded_accounts, coalesce(sum(cents), 0)::DOUBLE AS total_balance
FROM nightly
WHERE source_table = 'accounts' AND midnight::DATE - 1 <= (SELECT max(landed_at) FROM landed_accounts)
GROUP BY ALL
