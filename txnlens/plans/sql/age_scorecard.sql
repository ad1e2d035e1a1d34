-- The five age groups in order with average spend, count, fraud and fraud rate.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
g AS (SELECT * FROM (VALUES (1, '18-25'), (2, '26-35'), (3, '36-45'), (4, '46-55'), (5, '56+')) t(age_order, sender_age_group)),
a AS (
    SELECT sender_age_group, avg(amount_inr) AS avg_spend, count(*) AS count, CAST(sum(fraud_flag) AS BIGINT) AS fraud
    FROM r GROUP BY sender_age_group
)
SELECT CAST(g.age_order AS INTEGER) AS age_order, g.sender_age_group, a.avg_spend, a.count, a.fraud,
       100.0 * a.fraud / a.count AS fraud_rate
FROM g LEFT JOIN a USING (sender_age_group)
ORDER BY g.age_order
