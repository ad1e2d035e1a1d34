-- Bank scorecard for every saved preset.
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
),
t AS (SELECT preset_id, count(*) AS n FROM m GROUP BY preset_id)
SELECT m.preset_id, m.sender_bank,
       count(*) AS count,
       count(*) FILTER (WHERE m.transaction_status IS DISTINCT FROM 'SUCCESS') AS failed,
       CAST(sum(m.fraud_flag) AS BIGINT) AS fraud,
       100.0 * count(*) FILTER (WHERE m.transaction_status IS DISTINCT FROM 'SUCCESS') / count(*) AS failure_pct,
       CAST(sum(m.amount_inr) AS DOUBLE) / 100000 AS value_lakhs,
       100.0 * count(*) / any_value(t.n) AS market_share
FROM m JOIN t USING (preset_id)
WHERE m.sender_bank IS NOT NULL
GROUP BY m.preset_id, m.sender_bank ORDER BY 1, 2
