-- Each state's fraud rate and its lift over the lowest state rate.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
a AS (SELECT sender_state, 100.0 * CAST(sum(fraud_flag) AS DOUBLE) / count(*) AS fraud_rate FROM r WHERE sender_state IS NOT NULL GROUP BY sender_state)
SELECT sender_state, fraud_rate,
       CASE WHEN (SELECT min(fraud_rate) FROM a) <> 0 THEN 100.0 * (fraud_rate / (SELECT min(fraud_rate) FROM a) - 1) END AS lift_vs_lowest_pct
FROM a ORDER BY sender_state
