-- Sending banks ranked by rows with share and running share of all rows.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
a AS (SELECT sender_bank, count(*) AS n FROM r GROUP BY sender_bank),
b AS (
    SELECT sender_bank, CAST(row_number() OVER (ORDER BY n DESC, sender_bank NULLS LAST) AS INTEGER) AS rank,
           100.0 * CAST(n AS DOUBLE) / (SELECT sum(n) FROM a) AS share_pct
    FROM a
)
SELECT sender_bank, rank, share_pct,
       sum(share_pct) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct
FROM b ORDER BY rank
