WITH $feed
SELECT id AS account_id, customer_id, account_type, balance, currency,
       NOT arg_max(has_image, log_no) OVER account AS is_deleted, max(lsn) OVER account AS last_lsn,
       min(balance) OVER account AS lowest_balance, max(balance) OVER account AS highest_balance
FROM changes WHERE source_table = 'accounts' WINDOW account AS (PARTITION BY id)
QUALIFY row_number() OVER (account ORDER BY has_image DESC, log_no DESC) = 1
