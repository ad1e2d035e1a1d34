-- Each current transaction with a valid time beside its payer's strictly earlier ones.
WITH r AS (
    SELECT * FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
), e AS (
    SELECT r.transaction_id, payer_id, amount_inr, device_id,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN epoch(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')) END AS t
    FROM r LEFT JOIN txn_devices USING (transaction_id)
), s AS (
    SELECT *, count(*) OVER past AS n, avg(amount_inr) OVER past AS mean,
           count(*) OVER (PARTITION BY payer_id, CAST(t AS BIGINT) % 86400 // 3600 ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS same_hour,
           min(t) OVER (PARTITION BY payer_id, device_id) AS first_use
    FROM e WHERE t IS NOT NULL
    WINDOW past AS (PARTITION BY payer_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT transaction_id, payer_id, n AS earlier_count,
       CASE WHEN mean <> 0 THEN amount_inr / mean END AS amount_ratio,
       CASE WHEN device_id IS NOT NULL THEN first_use = t END AS new_device,
       CASE WHEN n > 0 THEN same_hour / n END AS hour_share
FROM s
