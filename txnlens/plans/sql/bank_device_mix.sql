-- Counts per (bank, device) pair with both present.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT sender_bank, device_type, count(*) AS count
FROM r WHERE sender_bank IS NOT NULL AND device_type IS NOT NULL
GROUP BY sender_bank, device_type
ORDER BY sender_bank, device_type
