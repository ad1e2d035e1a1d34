-- Monday..Sunday counts of the delivered day name.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
d AS (
    SELECT CAST(i + 1 AS INTEGER) AS day_order, dayname(DATE '2024-01-01' + CAST(i AS INTEGER)) AS day_of_week
    FROM range(0, 7) t(i)
)
SELECT d.day_order, d.day_of_week, nullif((SELECT count(*) FROM r WHERE r.day_of_week = d.day_of_week), 0) AS count
FROM d
ORDER BY d.day_order
