-- Per category, the age group with the most rows and its share of the category.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
a AS (
    SELECT merchant_category, sender_age_group, count(*) AS count
    FROM r WHERE merchant_category IS NOT NULL AND sender_age_group IS NOT NULL
    GROUP BY merchant_category, sender_age_group
)
SELECT merchant_category, sender_age_group, count, 100.0 * count / sum(count) OVER (PARTITION BY merchant_category) AS share_pct
FROM a
QUALIFY row_number() OVER (PARTITION BY merchant_category ORDER BY count DESC, sender_age_group) = 1
ORDER BY merchant_category
