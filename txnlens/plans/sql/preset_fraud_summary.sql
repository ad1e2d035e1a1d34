-- Fraud headline for every saved preset.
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
SELECT f.preset_id,
       count(*) FILTER (WHERE m.fraud_flag = 1) AS fraud_count,
       100.0 * count(*) FILTER (WHERE m.fraud_flag = 1) / greatest(count(m.hit), 1) AS fraud_pct,
       avg(m.amount_inr) FILTER (WHERE m.fraud_flag = 1) AS avg_fraud_amount,
       count(DISTINCT m.sender_state) FILTER (WHERE m.fraud_flag = 1) AS states_affected
FROM dash_filters f LEFT JOIN m ON m.preset_id = f.preset_id
GROUP BY f.preset_id ORDER BY f.preset_id
