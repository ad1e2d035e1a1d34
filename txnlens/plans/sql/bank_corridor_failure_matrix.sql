-- Failures (status exactly FAILED) and failure rate per pair of sending and receiving bank.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT sender_bank, receiver_bank,
       count(*) AS transaction_count,
       count(*) FILTER (WHERE transaction_status = 'FAILED') AS failed_transactions,
       CAST(CAST((20000 * CAST(count(*) FILTER (WHERE transaction_status = 'FAILED') AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS failure_rate
FROM r GROUP BY sender_bank, receiver_bank
ORDER BY sender_bank, receiver_bank
