-- Count, value, mean amount and fraud per saved preset, chart frame and group.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
m AS (
    SELECT f.preset_id, 1 AS hit, r.*
    FROM dash_filters f JOIN r
      ON (len(f.months) = 0 OR list_contains(f.months, monthname(r.event_time)))
     AND (f.sender_state = 'All States' OR f.sender_state = r.sender_state)
     AND (f.sender_bank = 'All Banks' OR f.sender_bank = r.sender_bank)
     AND (f.transaction_type = 'All Types' OR f.transaction_type = r.transaction_type)
     AND (f.sender_age_group = 'All Ages' OR f.sender_age_group = r.sender_age_group)
),
k AS (
    SELECT preset_id, amount_inr, fraud_flag, unnest([
        {'frame': 'hour', 'key_1': CAST(hour_of_day AS VARCHAR), 'key_2': CAST(NULL AS VARCHAR), 'n': 1},
        {'frame': 'type', 'key_1': CAST(transaction_type AS VARCHAR), 'key_2': CAST(NULL AS VARCHAR), 'n': 1},
        {'frame': 'weekday', 'key_1': CAST(day_of_week AS VARCHAR), 'key_2': CAST(NULL AS VARCHAR), 'n': 1},
        {'frame': 'state', 'key_1': CAST(sender_state AS VARCHAR), 'key_2': CAST(NULL AS VARCHAR), 'n': 1},
        {'frame': 'category', 'key_1': CAST(merchant_category AS VARCHAR), 'key_2': CAST(NULL AS VARCHAR), 'n': 1},
        {'frame': 'age', 'key_1': CAST(sender_age_group AS VARCHAR), 'key_2': CAST(NULL AS VARCHAR), 'n': 1},
        {'frame': 'bucket', 'key_1': CAST(CASE WHEN amount_inr > 0 AND amount_inr <= 100 THEN 'micro'
                WHEN amount_inr > 100 AND amount_inr <= 500 THEN 'small'
                WHEN amount_inr > 500 AND amount_inr <= 1000 THEN 'medium'
                WHEN amount_inr > 1000 AND amount_inr <= 5000 THEN 'large'
                WHEN amount_inr > 5000 AND amount_inr <= 100000 THEN 'very_large' END AS VARCHAR), 'key_2': CAST(NULL AS VARCHAR), 'n': 1},
        {'frame': 'daytype', 'key_1': CAST(is_weekend AS VARCHAR), 'key_2': CAST(NULL AS VARCHAR), 'n': 1},
        {'frame': 'network', 'key_1': CAST(network_type AS VARCHAR), 'key_2': CAST(NULL AS VARCHAR), 'n': 1},
        {'frame': 'device_network', 'key_1': CAST(device_type AS VARCHAR), 'key_2': CAST(network_type AS VARCHAR), 'n': 2},
        {'frame': 'age_category', 'key_1': CAST(sender_age_group AS VARCHAR), 'key_2': CAST(merchant_category AS VARCHAR), 'n': 2},
        {'frame': 'bank_device', 'key_1': CAST(sender_bank AS VARCHAR), 'key_2': CAST(device_type AS VARCHAR), 'n': 2},
        {'frame': 'corridor', 'key_1': CAST(sender_bank AS VARCHAR), 'key_2': CAST(receiver_bank AS VARCHAR), 'n': 2}
    ], recursive := true)
    FROM m
)
SELECT preset_id, frame, key_1, key_2, count(*) AS count, CAST(coalesce(sum(amount_inr), 0) AS BIGINT) AS value, avg(amount_inr) AS avg_amount,
       CAST(coalesce(sum(fraud_flag), 0) AS BIGINT) AS fraud, 100.0 * CAST(coalesce(sum(fraud_flag), 0) AS DOUBLE) / count(*) AS fraud_rate
FROM k WHERE key_1 IS NOT NULL AND (key_2 IS NOT NULL OR n = 1)
GROUP BY preset_id, frame, key_1, key_2
