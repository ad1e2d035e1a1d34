-- Fraud rate and row share of high-value (> 10,000) against all other transactions.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT CASE WHEN amount_inr > 10000 THEN 'High Value (>10K)' ELSE 'Normal (<=10K)' END AS transaction_segment,
       count(*) AS transaction_count,
       CAST(CAST((200000 * CAST(sum(fraud_flag) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3)) AS fraud_rate,
       CAST(CAST((20000 * CAST(count(*) AS HUGEINT) + (SELECT count(*) FROM r)) // (2 * (SELECT count(*) FROM r)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS row_share
FROM r GROUP BY 1
ORDER BY 1
