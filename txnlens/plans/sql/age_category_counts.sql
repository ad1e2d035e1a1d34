-- Counts for each (sender age group, merchant category) pair present.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT sender_age_group, merchant_category, count(*) AS transaction_count
FROM r GROUP BY sender_age_group, merchant_category
ORDER BY transaction_count DESC, sender_age_group, merchant_category
