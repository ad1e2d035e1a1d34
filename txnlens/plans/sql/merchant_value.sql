-- Value in lakh, count and average ticket per merchant category.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT merchant_category, count(*) AS transaction_count, CAST(CAST(sign(sum(amount_inr)) * ((2 * abs(CAST(sum(amount_inr) AS HUGEINT)) + 1000) // 2000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS total_value_lakhs, CAST(CASE WHEN count(amount_inr) > 0 THEN sign(sum(amount_inr)) * ((2 * abs(CAST(sum(amount_inr) AS HUGEINT)) + count(amount_inr)) // (2 * count(amount_inr))) END AS DECIMAL(38,0)) AS avg_transaction_value
FROM r GROUP BY merchant_category
ORDER BY total_value_lakhs DESC NULLS FIRST, merchant_category
