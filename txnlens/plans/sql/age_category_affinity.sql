-- Shares of each category within age groups and overall, with ranks.
WITH r AS (
    SELECT * FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
), a AS (
    SELECT sender_age_group, merchant_category, count(*) AS count FROM r
    WHERE merchant_category IS NOT NULL AND sender_age_group IS NOT NULL GROUP BY ALL
), s AS (
    SELECT *, 100.0 * count / sum(count) OVER (PARTITION BY sender_age_group) AS age_share_pct,
           100.0 * sum(count) OVER (PARTITION BY merchant_category) / sum(count) OVER () AS platform_share_pct
    FROM a
)
SELECT *, age_share_pct / platform_share_pct AS affinity,
       row_number() OVER (PARTITION BY sender_age_group ORDER BY count DESC, merchant_category) AS rank
FROM s
