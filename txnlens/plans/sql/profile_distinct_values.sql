-- Rows per distinct delivered value of each categorical column, over current rows.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT 'transaction_type' AS column_name, transaction_type AS value, count(*) AS row_count FROM r GROUP BY transaction_type
UNION ALL
SELECT 'merchant_category' AS column_name, merchant_category AS value, count(*) AS row_count FROM r GROUP BY merchant_category
UNION ALL
SELECT 'transaction_status' AS column_name, transaction_status AS value, count(*) AS row_count FROM r GROUP BY transaction_status
UNION ALL
SELECT 'sender_age_group' AS column_name, sender_age_group AS value, count(*) AS row_count FROM r GROUP BY sender_age_group
UNION ALL
SELECT 'receiver_age_group' AS column_name, receiver_age_group AS value, count(*) AS row_count FROM r GROUP BY receiver_age_group
UNION ALL
SELECT 'sender_state' AS column_name, sender_state AS value, count(*) AS row_count FROM r GROUP BY sender_state
UNION ALL
SELECT 'sender_bank' AS column_name, sender_bank AS value, count(*) AS row_count FROM r GROUP BY sender_bank
UNION ALL
SELECT 'receiver_bank' AS column_name, receiver_bank AS value, count(*) AS row_count FROM r GROUP BY receiver_bank
UNION ALL
SELECT 'device_type' AS column_name, device_type AS value, count(*) AS row_count FROM r GROUP BY device_type
UNION ALL
SELECT 'network_type' AS column_name, network_type AS value, count(*) AS row_count FROM r GROUP BY network_type
UNION ALL
SELECT 'day_of_week' AS column_name, day_of_week AS value, count(*) AS row_count FROM r GROUP BY day_of_week
