-- Twelve calendar months with count, value, fraud and value in lakh; empty months keep null measures.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
m AS (
    SELECT CAST(i AS INTEGER) AS month_num, monthname(make_date(2024, CAST(i AS INTEGER), 1)) AS month
    FROM range(1, 13) t(i)
), a AS (
    SELECT month(event_time) AS month_num, count(*) AS c, sum(amount_inr) AS v, sum(fraud_flag) AS f
    FROM r WHERE event_time IS NOT NULL GROUP BY 1
)
SELECT m.month_num, m.month, substr(m.month, 1, 3) AS month_short,
       a.c AS count, CAST(a.v AS BIGINT) AS value, CAST(a.f AS BIGINT) AS fraud,
       CAST(a.v AS DOUBLE) / 100000.0 AS value_lakhs
FROM m LEFT JOIN a USING (month_num)
ORDER BY m.month_num
