-- Busiest and quietest month, weekday and hour, and the hour with most fraud rows.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
c AS (
    SELECT 'month' AS dimension, monthname(event_time) AS v, CAST(NULL AS INTEGER) AS num, count(*) AS n,
           count(*) FILTER (WHERE fraud_flag = 1) AS f
    FROM r WHERE event_time IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'day_of_week', day_of_week, NULL, count(*), count(*) FILTER (WHERE fraud_flag = 1)
    FROM r WHERE day_of_week IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'hour_of_day', CAST(hour_of_day AS VARCHAR), hour_of_day, count(*), count(*) FILTER (WHERE fraud_flag = 1)
    FROM r WHERE hour_of_day IS NOT NULL GROUP BY 2, 3
)
SELECT dimension, 'peak' AS kind, first(v ORDER BY n DESC, num, v) AS value, first(n ORDER BY n DESC, num, v) AS row_count FROM c GROUP BY dimension
UNION ALL
SELECT dimension, 'trough', first(v ORDER BY n, num, v), first(n ORDER BY n, num, v) FROM c GROUP BY dimension
UNION ALL
SELECT dimension, 'fraud_peak', first(v ORDER BY f DESC, num), first(f ORDER BY f DESC, num) FROM c WHERE dimension = 'hour_of_day' GROUP BY dimension
