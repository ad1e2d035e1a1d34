-- Transaction type mix: count, share of all rows (2 dp) and average ticket.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT transaction_type,
       count(*) AS transaction_count,
       CAST(CAST((20000 * CAST(count(*) AS HUGEINT) + (SELECT count(*) FROM r)) // (2 * (SELECT count(*) FROM r)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS share_percentage,
       CAST(CASE WHEN count(amount_inr) > 0 THEN sign(sum(amount_inr)) * ((2 * abs(CAST(sum(amount_inr) AS HUGEINT)) + count(amount_inr)) // (2 * count(amount_inr))) END AS DECIMAL(38,0)) AS avg_transaction_value
FROM r GROUP BY transaction_type
ORDER BY transaction_count DESC, transaction_type
