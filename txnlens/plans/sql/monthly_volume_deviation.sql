-- Rows per event month against the mean month, in percent.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
a AS (SELECT CAST(month(event_time) AS INTEGER) AS month_num, monthname(event_time) AS month, count(*) AS count FROM r WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT month_num, month, count, 100.0 * (count / (SELECT avg(count) FROM a) - 1) AS deviation_pct FROM a ORDER BY month_num
