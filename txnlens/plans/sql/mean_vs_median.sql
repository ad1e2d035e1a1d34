-- Mean against continuous median of non-null amounts.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT avg(amount_inr) AS mean_amount,
       CAST(quantile_cont(amount_inr, 0.5) AS DOUBLE) AS median_amount,
       CASE WHEN quantile_cont(amount_inr, 0.5) <> 0 THEN avg(amount_inr) / quantile_cont(amount_inr, 0.5) END AS mean_to_median
FROM r
