-- Fraud cases and fraud rate per sender state.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT sender_state,
       count(*) AS total_transactions,
       CAST(sum(fraud_flag) AS BIGINT) AS fraud_cases,
       CAST(CAST((200000 * CAST(sum(fraud_flag) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3)) AS fraud_rate
FROM r GROUP BY sender_state
ORDER BY fraud_cases DESC, sender_state
