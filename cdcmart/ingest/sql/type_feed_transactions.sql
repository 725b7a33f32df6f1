WITH $feed
SELECT msg_partition, msg_offset, id AS transaction_id, account_id, related_account_id, amount,
       txn_type AS transaction_type, status, created AS transaction_time,
       coalesce(array_to_string([
           field[1] FOR field IN [
               ('account_id', account_id IS NULL), ('amount', amount IS NULL), ('created_at', created IS NULL),
               ('id', id IS NULL), ('related_account_id', related_account_id IS NULL),
               ('status', status IS NULL), ('txn_type', txn_type IS NULL)]
           IF field[2] AND json_type(envelope, '$.after.' || field[1]) <> 'NULL'], ','), '') AS bad_fields
FROM envelopes WHERE source_table = 'transactions' AND has_image
