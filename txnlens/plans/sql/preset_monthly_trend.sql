-- Monthly trend for every saved preset; months without rows absent.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
m AS (
    SELECT f.preset_id, 1 AS hit, r.*
    FROM dash_filters f JOIN r
      ON (len(f.months) = 0 OR list_contains(f.months, monthname(r.event_time)))
     AND (f.sender_state = 'All States' OR f.sender_state = r.sender_state)
     AND (f.sender_bank = 'All Banks' OR f.sender_bank = r.sender_bank)
     AND (f.transaction_type = 'All Types' OR f.transaction_type = r.transaction_type)
     AND (f.sender_age_group = 'All Ages' OR f.sender_age_group = r.sender_age_group)
)
SELECT preset_id, CAST(month(event_time) AS INTEGER) AS month_num, monthname(event_time) AS month,
       count(*) AS count, CAST(sum(amount_inr) AS DOUBLE) / 100000 AS value_lakhs, CAST(sum(fraud_flag) AS BIGINT) AS fraud
FROM m WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2
