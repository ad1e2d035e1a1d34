-- Rows per right-closed amount bucket, largest first.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
b AS (
    SELECT CASE WHEN amount_inr > 0 AND amount_inr <= 100 THEN 'micro'
                WHEN amount_inr > 100 AND amount_inr <= 500 THEN 'small'
                WHEN amount_inr > 500 AND amount_inr <= 1000 THEN 'medium'
                WHEN amount_inr > 1000 AND amount_inr <= 5000 THEN 'large'
                WHEN amount_inr > 5000 AND amount_inr <= 100000 THEN 'very_large' END AS amount_bucket
    FROM r
)
SELECT amount_bucket, count(*) AS count FROM b WHERE amount_bucket IS NOT NULL
GROUP BY amount_bucket ORDER BY count DESC, amount_bucket
