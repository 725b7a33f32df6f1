WITH $landed, $entries
SELECT account_id, id AS transaction_id, leg, created AS transaction_time, signed::DOUBLE AS signed_amount,
       row_number() OVER in_order AS entry_no, (sum(signed) OVER in_order)::DOUBLE AS running_total
FROM entries WHERE created IS NOT NULL
WINDOW in_order AS (PARTITION BY account_id ORDER BY created, id, leg)
