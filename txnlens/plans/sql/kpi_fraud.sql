-- Fraud headline: fraud rows, guarded fraud %, average fraud amount, states with fraud.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT count(*) FILTER (WHERE fraud_flag = 1) AS fraud_count,
       100.0 * count(*) FILTER (WHERE fraud_flag = 1) / greatest(count(*), 1) AS fraud_pct,
       avg(amount_inr) FILTER (WHERE fraud_flag = 1) AS avg_fraud_amount,
       count(DISTINCT sender_state) FILTER (WHERE fraud_flag = 1) AS states_affected
FROM r
