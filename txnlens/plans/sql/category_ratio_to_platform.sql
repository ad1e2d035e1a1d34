-- Average ticket per category as a multiple of the platform average ticket.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT merchant_category, avg(amount_inr) AS avg_amount, (SELECT avg(amount_inr) FROM r) AS platform_avg,
       CASE WHEN (SELECT avg(amount_inr) FROM r) <> 0 THEN avg(amount_inr) / (SELECT avg(amount_inr) FROM r) END AS ratio
FROM r GROUP BY merchant_category ORDER BY merchant_category NULLS LAST
