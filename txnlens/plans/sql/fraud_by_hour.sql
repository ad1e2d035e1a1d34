-- Fraud rows per delivered hour with the peak hour (ties: smaller hour) marked.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
a AS (
    SELECT hour_of_day, count(*) AS fraud_count
    FROM r WHERE fraud_flag = 1 AND hour_of_day IS NOT NULL GROUP BY hour_of_day
)
SELECT hour_of_day, fraud_count,
       hour_of_day = (SELECT hour_of_day FROM a ORDER BY fraud_count DESC, hour_of_day LIMIT 1) AS is_peak
FROM a
ORDER BY hour_of_day
