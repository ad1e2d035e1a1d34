-- Share of each sending bank's rows whose receiving bank is exactly the same.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT sender_bank, count(*) AS total,
       count(*) FILTER (WHERE receiver_bank = sender_bank) AS same_bank,
       100.0 * count(*) FILTER (WHERE receiver_bank = sender_bank) / count(*) AS share_pct
FROM r WHERE sender_bank IS NOT NULL GROUP BY sender_bank ORDER BY sender_bank
