-- Volume and value in lakh per delivered sender state.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT sender_state, count(*) AS transaction_count, CAST(CAST(sign(sum(amount_inr)) * ((2 * abs(CAST(sum(amount_inr) AS HUGEINT)) + 1000) // 2000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS total_value_lakhs
FROM r GROUP BY sender_state
ORDER BY total_value_lakhs DESC NULLS FIRST, sender_state
