-- Monday..Sunday x hour count matrix of the delivered day name and hour; empty cells null.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
d AS (SELECT CAST(i + 1 AS INTEGER) AS day_order, dayname(DATE '2024-01-01' + CAST(i AS INTEGER)) AS day_of_week FROM range(0, 7) t(i))
SELECT d.day_order, d.day_of_week,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 0), 0) AS h00,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 1), 0) AS h01,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 2), 0) AS h02,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 3), 0) AS h03,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 4), 0) AS h04,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 5), 0) AS h05,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 6), 0) AS h06,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 7), 0) AS h07,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 8), 0) AS h08,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 9), 0) AS h09,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 10), 0) AS h10,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 11), 0) AS h11,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 12), 0) AS h12,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 13), 0) AS h13,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 14), 0) AS h14,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 15), 0) AS h15,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 16), 0) AS h16,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 17), 0) AS h17,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 18), 0) AS h18,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 19), 0) AS h19,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 20), 0) AS h20,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 21), 0) AS h21,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 22), 0) AS h22,
       nullif(count(r.transaction_id) FILTER (WHERE r.hour_of_day = 23), 0) AS h23
FROM d LEFT JOIN r ON r.day_of_week = d.day_of_week
GROUP BY d.day_order, d.day_of_week
ORDER BY d.day_order
