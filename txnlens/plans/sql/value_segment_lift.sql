-- Fraud rate of rows above 10,000 against all others, with the relative lift.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
a AS (
    SELECT count(*) FILTER (WHERE amount_inr > 10000) AS high_rows,
           sum(fraud_flag) FILTER (WHERE amount_inr > 10000) AS hf,
           count(*) FILTER (WHERE amount_inr <= 10000 OR amount_inr IS NULL) AS normal_rows,
           sum(fraud_flag) FILTER (WHERE amount_inr <= 10000 OR amount_inr IS NULL) AS nf
    FROM r
), b AS (
    SELECT high_rows, CASE WHEN high_rows > 0 THEN 100.0 * CAST(hf AS DOUBLE) / high_rows END AS high_rate,
           normal_rows, CASE WHEN normal_rows > 0 THEN 100.0 * CAST(nf AS DOUBLE) / normal_rows END AS normal_rate
    FROM a
)
SELECT *, CASE WHEN normal_rate <> 0 THEN 100.0 * (high_rate / normal_rate - 1) END AS lift_pct FROM b
