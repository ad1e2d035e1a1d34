-- The ten (state, type, category) combinations with the most fraud cases.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT sender_state, transaction_type, merchant_category,
       count(*) AS total_transactions,
       CAST(sum(fraud_flag) AS BIGINT) AS fraud_cases
FROM r GROUP BY sender_state, transaction_type, merchant_category
ORDER BY fraud_cases DESC, sender_state NULLS LAST, transaction_type NULLS LAST, merchant_category NULLS LAST
LIMIT 10
