-- The analysis table: current row per transaction with parsed time and derived columns.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT transaction_id, event_time AS timestamp, transaction_type, merchant_category, amount_inr, transaction_status,
       sender_age_group, receiver_age_group, sender_state, sender_bank, receiver_bank, device_type, network_type,
       fraud_flag, hour_of_day, day_of_week, is_weekend, payer_id, payee_id, ingested_at,
       monthname(event_time) AS month,
       CAST(month(event_time) AS INTEGER) AS month_num,
       CAST(hour(event_time) AS INTEGER) AS hour,
       CASE WHEN amount_inr > 0 AND amount_inr <= 100 THEN 'micro'
            WHEN amount_inr > 100 AND amount_inr <= 500 THEN 'small'
            WHEN amount_inr > 500 AND amount_inr <= 1000 THEN 'medium'
            WHEN amount_inr > 1000 AND amount_inr <= 5000 THEN 'large'
            WHEN amount_inr > 5000 AND amount_inr <= 100000 THEN 'very_large' END AS amount_bucket,
       CASE WHEN transaction_status = 'SUCCESS' THEN 1 ELSE 0 END AS is_success,
       CASE WHEN sender_bank = receiver_bank THEN 1 ELSE 0 END AS is_same_bank,
       CASE sender_age_group WHEN '18-25' THEN 1 WHEN '26-35' THEN 2 WHEN '36-45' THEN 3 WHEN '46-55' THEN 4 WHEN '56+' THEN 5 END AS sender_age_order
FROM r
