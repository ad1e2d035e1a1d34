-- Count, average ticket and fraud rate per network type.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT network_type, count(*) AS count, avg(amount_inr) AS avg_amount, 100.0 * sum(fraud_flag) / count(*) AS fraud_rate
FROM r WHERE network_type IS NOT NULL
GROUP BY network_type ORDER BY network_type
