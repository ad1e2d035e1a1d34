-- Count and average spend per delivered sender age group.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT sender_age_group, count(*) AS transaction_count, CAST(CASE WHEN count(amount_inr) > 0 THEN sign(sum(amount_inr)) * ((2 * abs(CAST(sum(amount_inr) AS HUGEINT)) + count(amount_inr)) // (2 * count(amount_inr))) END AS DECIMAL(38,0)) AS avg_spend
FROM r GROUP BY sender_age_group
ORDER BY avg_spend DESC NULLS FIRST, sender_age_group
