-- State then category count hierarchy for every saved preset.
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
k AS (SELECT * FROM m WHERE sender_state IS NOT NULL AND merchant_category IS NOT NULL)
SELECT preset_id, 2 AS level, sender_state, merchant_category, count(*) AS count FROM k GROUP BY 1, 3, 4
UNION ALL
SELECT preset_id, 1, sender_state, NULL, count(*) FROM k GROUP BY 1, 3
UNION ALL
SELECT f.preset_id, 0, NULL, NULL, count(k.preset_id) FROM dash_filters f LEFT JOIN k ON k.preset_id = f.preset_id GROUP BY f.preset_id
