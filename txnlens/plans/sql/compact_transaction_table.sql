-- What each event month of the current rows holds.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT strftime(event_time, '%Y-%m') AS event_month, count(*) AS rows, coalesce(sum(amount_inr), 0) AS value, min(event_time) AS first_event,
       max(event_time) AS last_event, max(ingested_at) AS latest_arrival
FROM r GROUP BY 1
