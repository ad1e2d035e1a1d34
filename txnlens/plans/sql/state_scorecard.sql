-- Per non-null state: count, value, average ticket, fraud, lakh, fraud rate and the highest/lowest flag.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
a AS (
    SELECT sender_state, count(*) AS count, CAST(sum(amount_inr) AS BIGINT) AS value, avg(amount_inr) AS avg_amount,
           CAST(sum(fraud_flag) AS BIGINT) AS fraud
    FROM r WHERE sender_state IS NOT NULL GROUP BY sender_state
), b AS (
    SELECT *, CAST(value AS DOUBLE) / 100000 AS value_lakhs, 100.0 * fraud / count AS fraud_rate FROM a
)
SELECT *,
       CASE WHEN fraud_rate = (SELECT max(fraud_rate) FROM b) THEN 'max'
            WHEN fraud_rate = (SELECT min(fraud_rate) FROM b) THEN 'min' END AS extreme
FROM b
ORDER BY sender_state
