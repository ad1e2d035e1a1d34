-- KPI sums of the current transactions for every choice of five filters; null is an open filter.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
), v AS (
    SELECT monthname(event_time) AS month, sender_state, sender_bank, transaction_type, sender_age_group, amount_inr, transaction_status, fraud_flag FROM r
), c AS (
    SELECT month, sender_state, sender_bank, transaction_type, sender_age_group, count(*) AS rows, count(amount_inr) AS amount_rows,
           coalesce(sum(amount_inr), 0) AS total_value, count(*) FILTER (WHERE transaction_status = 'SUCCESS') AS successes, sum(fraud_flag) AS fraud_cases,
           grouping(month) AS g1, grouping(sender_state) AS g2, grouping(sender_bank) AS g3, grouping(transaction_type) AS g4, grouping(sender_age_group) AS g5
    FROM v GROUP BY CUBE (month, sender_state, sender_bank, transaction_type, sender_age_group)
)
SELECT month, sender_state, sender_bank, transaction_type, sender_age_group, rows, amount_rows, total_value, successes, fraud_cases FROM c
WHERE rows > 0 AND (g1 = 1 OR month IS NOT NULL) AND (g2 = 1 OR sender_state IS NOT NULL) AND (g3 = 1 OR sender_bank IS NOT NULL)
  AND (g4 = 1 OR transaction_type IS NOT NULL) AND (g5 = 1 OR sender_age_group IS NOT NULL)
