-- The ten sending banks with the largest share of transactions.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT sender_bank,
       CAST(CAST((20000 * CAST(count(*) AS HUGEINT) + (SELECT count(*) FROM r)) // (2 * (SELECT count(*) FROM r)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS contribution_percentage
FROM r GROUP BY sender_bank
ORDER BY count(*) DESC, sender_bank NULLS LAST
LIMIT 10
