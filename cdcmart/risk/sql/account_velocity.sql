WITH $landed
SELECT id AS transaction_id, account_id, created AS transaction_time,
       count(*) OVER last_hour AS count_1h, count(*) OVER last_day AS count_24h,
       coalesce(sum(cents) OVER last_day, 0)::DOUBLE AS amount_24h, max(amount) OVER last_day AS max_amount_24h
FROM transactions WHERE account_id IS NOT NULL AND created IS NOT NULL
WINDOW last_hour AS (PARTITION BY account_id ORDER BY epoch_us(created) RANGE 3599999999 PRECEDING),
       last_day AS (PARTITION BY account_id ORDER BY epoch_us(created) RANGE 86399999999 PRECEDING)
