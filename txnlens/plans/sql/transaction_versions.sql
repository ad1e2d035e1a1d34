-- Different arrivals of each transaction in order, and the columns in which each differs from the one before.
WITH d AS (
    SELECT * FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id, ingested_at) = 1
)
SELECT transaction_id, row_number() OVER v AS version, ingested_at AS valid_from, lead(ingested_at) OVER v AS valid_to, transaction_status, amount_inr, fraud_flag,
       CASE WHEN row_number() OVER v = 1 THEN [] ELSE list_filter([
           CASE WHEN amount_inr IS DISTINCT FROM lag(amount_inr) OVER v THEN 'amount_inr' END,
           CASE WHEN day_of_week IS DISTINCT FROM lag(day_of_week) OVER v THEN 'day_of_week' END,
           CASE WHEN device_type IS DISTINCT FROM lag(device_type) OVER v THEN 'device_type' END,
           CASE WHEN fraud_flag IS DISTINCT FROM lag(fraud_flag) OVER v THEN 'fraud_flag' END,
           CASE WHEN hour_of_day IS DISTINCT FROM lag(hour_of_day) OVER v THEN 'hour_of_day' END,
           CASE WHEN is_weekend IS DISTINCT FROM lag(is_weekend) OVER v THEN 'is_weekend' END,
           CASE WHEN merchant_category IS DISTINCT FROM lag(merchant_category) OVER v THEN 'merchant_category' END,
           CASE WHEN network_type IS DISTINCT FROM lag(network_type) OVER v THEN 'network_type' END,
           CASE WHEN payee_id IS DISTINCT FROM lag(payee_id) OVER v THEN 'payee_id' END,
           CASE WHEN payer_id IS DISTINCT FROM lag(payer_id) OVER v THEN 'payer_id' END,
           CASE WHEN receiver_age_group IS DISTINCT FROM lag(receiver_age_group) OVER v THEN 'receiver_age_group' END,
           CASE WHEN receiver_bank IS DISTINCT FROM lag(receiver_bank) OVER v THEN 'receiver_bank' END,
           CASE WHEN sender_age_group IS DISTINCT FROM lag(sender_age_group) OVER v THEN 'sender_age_group' END,
           CASE WHEN sender_bank IS DISTINCT FROM lag(sender_bank) OVER v THEN 'sender_bank' END,
           CASE WHEN sender_state IS DISTINCT FROM lag(sender_state) OVER v THEN 'sender_state' END,
           CASE WHEN timestamp IS DISTINCT FROM lag(timestamp) OVER v THEN 'timestamp' END,
           CASE WHEN transaction_status IS DISTINCT FROM lag(transaction_status) OVER v THEN 'transaction_status' END,
           CASE WHEN transaction_type IS DISTINCT FROM lag(transaction_type) OVER v THEN 'transaction_type' END
       ], lambda x: x IS NOT NULL) END AS changed_columns
FROM d WINDOW v AS (PARTITION BY transaction_id ORDER BY ingested_at)
