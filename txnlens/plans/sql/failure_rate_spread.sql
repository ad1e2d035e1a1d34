-- Worst and best bank by FAILED rate and the gap between them.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
a AS (
    SELECT sender_bank, 100.0 * CAST(count(*) FILTER (WHERE transaction_status = 'FAILED') AS DOUBLE) / count(*) AS rate
    FROM r WHERE sender_bank IS NOT NULL GROUP BY sender_bank
)
SELECT first(sender_bank ORDER BY rate DESC, sender_bank) AS worst_bank, max(rate) AS worst_rate,
       first(sender_bank ORDER BY rate, sender_bank) AS best_bank, min(rate) AS best_rate,
       max(rate) - min(rate) AS spread_pts, (max(rate) - min(rate)) * 100 AS spread_bps
FROM a
