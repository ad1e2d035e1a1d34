-- Counts and money flagged at each score of each model version, and the fraud money missed.
WITH r AS (
    SELECT * FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
), s AS (
    SELECT model_version, score, label = 1 AS is_fraud, coalesce(amount_inr, 0) AS amount
    FROM fraud_scores LEFT JOIN r USING (transaction_id) WHERE score IS NOT NULL AND NOT isnan(score)
), g AS (
    SELECT model_version, score, count(*) FILTER (WHERE is_fraud) AS f, count(*) FILTER (WHERE NOT is_fraud) AS l,
           coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS fv, coalesce(sum(amount) FILTER (WHERE NOT is_fraud), 0) AS lv
    FROM s GROUP BY ALL
)
SELECT model_version, score AS threshold, sum(f) OVER top AS fraud_flagged, sum(l) OVER top AS legit_flagged, sum(fv) OVER top AS fraud_value_stopped,
       sum(lv) OVER top AS legit_value_held, sum(fv) OVER (PARTITION BY model_version) - sum(fv) OVER top AS fraud_value_missed
FROM g WINDOW top AS (PARTITION BY model_version ORDER BY score DESC)
