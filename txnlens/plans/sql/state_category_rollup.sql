-- Counts per (state, category), per state and in total, over rows with both present.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
k AS (SELECT * FROM r WHERE sender_state IS NOT NULL AND merchant_category IS NOT NULL)
SELECT 2 AS level, sender_state, merchant_category, count(*) AS count FROM k GROUP BY sender_state, merchant_category
UNION ALL
SELECT 1, sender_state, NULL, count(*) FROM k GROUP BY sender_state
UNION ALL
SELECT 0, NULL, NULL, count(*) FROM k
