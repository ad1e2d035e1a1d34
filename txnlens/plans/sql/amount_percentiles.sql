-- Continuous percentiles of non-null amounts.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT CAST(quantile_cont(amount_inr, 0.25) AS DOUBLE) AS p25_value,
       CAST(quantile_cont(amount_inr, 0.5) AS DOUBLE) AS median_transaction,
       CAST(quantile_cont(amount_inr, 0.75) AS DOUBLE) AS p75_value,
       CAST(quantile_cont(amount_inr, 0.9) AS DOUBLE) AS p90_value,
       CAST(quantile_cont(amount_inr, 0.99) AS DOUBLE) AS p99_value
FROM r
