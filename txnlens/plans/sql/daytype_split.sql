-- Weekday versus weekend by the delivered flag; the 0 and the null flag are two Weekday rows.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT is_weekend,
       CASE WHEN is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(*) AS transaction_count,
       CAST(CASE WHEN count(amount_inr) > 0 THEN sign(sum(amount_inr)) * ((2 * abs(CAST(sum(amount_inr) AS HUGEINT)) + count(amount_inr)) // (2 * count(amount_inr))) END AS DECIMAL(38,0)) AS avg_transaction_value,
       CAST(CAST((200000 * CAST(sum(fraud_flag) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3)) AS fraud_rate
FROM r GROUP BY is_weekend
ORDER BY is_weekend NULLS LAST
