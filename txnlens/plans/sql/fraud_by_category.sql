-- Fraud rows per merchant category.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT merchant_category, count(*) AS fraud_count
FROM r WHERE fraud_flag = 1 AND merchant_category IS NOT NULL
GROUP BY merchant_category
ORDER BY fraud_count DESC, merchant_category
