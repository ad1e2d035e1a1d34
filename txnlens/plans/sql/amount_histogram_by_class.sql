-- Per fraud class: 70-bin density histogram of amounts clipped to [0, 15000] over the class's own range.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
c AS (SELECT fraud_flag, CAST(least(greatest(amount_inr, 0), 15000) AS DOUBLE) AS x FROM r WHERE amount_inr IS NOT NULL),
s AS (SELECT fraud_flag, min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / CAST(70 AS DOUBLE) AS w FROM c GROUP BY fraud_flag),
b AS (
    SELECT c.fraud_flag, CASE WHEN s.w > 0 THEN CAST(least(floor((c.x - s.lo) / s.w), 69) AS INTEGER) ELSE 0 END AS bin
    FROM c JOIN s USING (fraud_flag)
),
k AS (SELECT fraud_flag, bin, count(*) AS cnt FROM b GROUP BY fraud_flag, bin),
g AS (SELECT s.*, CAST(unnest(CASE WHEN s.w > 0 THEN range(0, 70) ELSE [0] END) AS INTEGER) AS bin FROM s)
SELECT g.fraud_flag, g.bin,
       g.lo + g.bin * g.w AS bin_lo,
       CASE WHEN g.w > 0 THEN g.lo + (g.bin + 1) * g.w ELSE g.hi END AS bin_hi,
       coalesce(k.cnt, 0) AS count,
       CASE WHEN g.w > 0 THEN coalesce(k.cnt, 0) / (g.n * g.w) END AS density
FROM g LEFT JOIN k USING (fraud_flag, bin)
ORDER BY g.fraud_flag, g.bin
