-- Payments of the same payer in the hour and the day up to each payment.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT transaction_id, payer_id, event_time AS timestamp,
       count(*) OVER h AS count_1h, CAST(coalesce(sum(amount_inr) OVER h, 0) AS BIGINT) AS value_1h,
       count(*) OVER d AS count_24h, CAST(coalesce(sum(amount_inr) OVER d, 0) AS BIGINT) AS value_24h
FROM r WHERE event_time IS NOT NULL
WINDOW h AS (PARTITION BY payer_id ORDER BY event_time RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW),
       d AS (PARTITION BY payer_id ORDER BY event_time RANGE BETWEEN INTERVAL 86399 SECOND PRECEDING AND CURRENT ROW)
