-- Unweighted mean of per-bank not-successful percentages.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
b AS (
    SELECT sender_bank, 100.0 * count(*) FILTER (WHERE transaction_status IS DISTINCT FROM 'SUCCESS') / count(*) AS failure_pct
    FROM r WHERE sender_bank IS NOT NULL GROUP BY sender_bank
)
SELECT avg(failure_pct) AS mean_failure_pct, count(*) AS bank_count FROM b
