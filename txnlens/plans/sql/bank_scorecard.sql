-- Per non-null bank: count, value, not-successful, fraud, failure %, lakh and share of all rows.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT sender_bank,
       count(*) AS count,
       CAST(sum(amount_inr) AS BIGINT) AS value,
       count(*) FILTER (WHERE transaction_status IS DISTINCT FROM 'SUCCESS') AS failed,
       CAST(sum(fraud_flag) AS BIGINT) AS fraud,
       100.0 * count(*) FILTER (WHERE transaction_status IS DISTINCT FROM 'SUCCESS') / count(*) AS failure_pct,
       CAST(sum(amount_inr) AS DOUBLE) / 100000 AS value_lakhs,
       100.0 * count(*) / (SELECT count(*) FROM r) AS market_share
FROM r WHERE sender_bank IS NOT NULL
GROUP BY sender_bank
ORDER BY sender_bank
