-- Counts per non-null type with share of the typed total, half up to one decimal.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
a AS (SELECT transaction_type, count(*) AS count FROM r WHERE transaction_type IS NOT NULL GROUP BY transaction_type)
SELECT transaction_type, count,
       CAST(CAST((2000 * CAST(count AS HUGEINT) + (SELECT sum(count) FROM a)) // (2 * (SELECT sum(count) FROM a)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) AS share_pct
FROM a ORDER BY count DESC, transaction_type
