-- Mean amount for each of the five age groups x every category present, long form.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
g AS (SELECT * FROM (VALUES (1, '18-25'), (2, '26-35'), (3, '36-45'), (4, '46-55'), (5, '56+')) t(age_order, sender_age_group)),
c AS (SELECT DISTINCT merchant_category FROM r WHERE merchant_category IS NOT NULL)
SELECT CAST(g.age_order AS INTEGER) AS age_order, g.sender_age_group, c.merchant_category,
       (SELECT avg(amount_inr) FROM r WHERE r.sender_age_group = g.sender_age_group AND r.merchant_category = c.merchant_category) AS mean_amount
FROM g, c
ORDER BY age_order, merchant_category
