-- Recency, frequency and value of each payer, and the share of payers that do worse in each.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
), p AS (
    SELECT payer_id, max(CAST(event_time AS DATE)) AS day, count(*) AS frequency, coalesce(sum(amount_inr), 0) AS monetary
    FROM r WHERE transaction_status = 'SUCCESS' AND event_time IS NOT NULL GROUP BY payer_id
)
SELECT payer_id, max(day) OVER () - day AS recency_days, frequency, monetary,
       1 + 5 * (rank() OVER (ORDER BY day) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS monetary_score
FROM p
