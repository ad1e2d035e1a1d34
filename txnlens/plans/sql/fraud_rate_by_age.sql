-- Fraud rate per non-null age label that has at least one fraud row.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT sender_age_group,
       CASE sender_age_group WHEN '18-25' THEN 1 WHEN '26-35' THEN 2 WHEN '36-45' THEN 3 WHEN '46-55' THEN 4 WHEN '56+' THEN 5 END AS age_order,
       count(*) FILTER (WHERE fraud_flag = 1) AS fraud,
       count(*) AS total,
       100.0 * count(*) FILTER (WHERE fraud_flag = 1) / count(*) AS fraud_rate
FROM r WHERE sender_age_group IS NOT NULL
GROUP BY sender_age_group
HAVING count(*) FILTER (WHERE fraud_flag = 1) >= 1
ORDER BY age_order NULLS LAST, sender_age_group
