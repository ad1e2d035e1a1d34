-- Failure rate (3 dp) per device and network pair.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT device_type, network_type,
       count(*) AS transaction_count,
       CAST(CAST((200000 * CAST(count(*) FILTER (WHERE transaction_status = 'FAILED') AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3)) AS failure_rate
FROM r GROUP BY device_type, network_type
ORDER BY failure_rate DESC, device_type, network_type
