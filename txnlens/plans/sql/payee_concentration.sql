-- The 20 payees with the most successful value, their share and running share.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
p AS (
    SELECT payee_id, count(*) AS rows, CAST(sum(amount_inr) AS BIGINT) AS value
    FROM r WHERE transaction_status = 'SUCCESS' AND amount_inr IS NOT NULL GROUP BY payee_id
), t AS (
    SELECT *, row_number() OVER (ORDER BY value DESC, payee_id) AS rank FROM p QUALIFY rank <= 20
), s AS (
    SELECT *, 100.0 * CAST(value AS DOUBLE) / CAST((SELECT sum(value) FROM p) AS DOUBLE) AS share_pct FROM t
)
SELECT payee_id, CAST(rank AS INTEGER) AS rank, rows, value, share_pct,
       sum(share_pct) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct
FROM s ORDER BY rank
