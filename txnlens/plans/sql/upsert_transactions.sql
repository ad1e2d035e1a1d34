-- Final keyed table after merging every arrival: per transaction_id, its latest-arriving raw row.
SELECT transaction_id, timestamp, transaction_status, amount_inr, fraud_flag, payer_id, payee_id, ingested_at, source_file
FROM txn_raw
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC NULLS LAST) = 1
