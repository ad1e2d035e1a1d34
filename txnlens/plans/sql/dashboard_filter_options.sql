-- Filter-menu choices: the sentinel, then distinct non-null values in code-point order.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
v AS (
    SELECT DISTINCT 'sender_state' AS dimension, sender_state AS option FROM r WHERE sender_state IS NOT NULL
    UNION ALL SELECT DISTINCT 'sender_bank', sender_bank FROM r WHERE sender_bank IS NOT NULL
    UNION ALL SELECT DISTINCT 'transaction_type', transaction_type FROM r WHERE transaction_type IS NOT NULL
    UNION ALL SELECT DISTINCT 'sender_age_group', sender_age_group FROM r WHERE sender_age_group IS NOT NULL
)
SELECT dimension, CAST(0 AS INTEGER) AS position, option
FROM (VALUES ('sender_state', 'All States'), ('sender_bank', 'All Banks'), ('transaction_type', 'All Types'), ('sender_age_group', 'All Ages')) t(dimension, option)
UNION ALL
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY option) AS INTEGER), option FROM v
