-- Value in lakh per category, tiered top / high (>= 75th percentile) / normal.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
a AS (
    SELECT merchant_category, CAST(sum(amount_inr) AS DOUBLE) / 100000 AS value_lakhs
    FROM r WHERE merchant_category IS NOT NULL GROUP BY merchant_category
)
SELECT merchant_category, value_lakhs,
       CASE WHEN value_lakhs = (SELECT max(value_lakhs) FROM a) THEN 'top'
            WHEN value_lakhs >= (SELECT quantile_cont(value_lakhs, 0.75) FROM a) THEN 'high'
            ELSE 'normal' END AS tier
FROM a
ORDER BY value_lakhs DESC, merchant_category
