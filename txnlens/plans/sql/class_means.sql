-- Rows and mean amount per fraud class.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT fraud_flag, count(*) AS rows, avg(amount_inr) AS mean_amount FROM r GROUP BY fraud_flag ORDER BY fraud_flag
