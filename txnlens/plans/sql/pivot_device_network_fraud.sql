-- Device x network matrix of fraud rates for the four exact network values.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT device_type,
       CASE WHEN count(*) FILTER (WHERE network_type = '3G') > 0 THEN 100.0 * sum(fraud_flag) FILTER (WHERE network_type = '3G') / count(*) FILTER (WHERE network_type = '3G') END AS net_3g,
       CASE WHEN count(*) FILTER (WHERE network_type = '4G') > 0 THEN 100.0 * sum(fraud_flag) FILTER (WHERE network_type = '4G') / count(*) FILTER (WHERE network_type = '4G') END AS net_4g,
       CASE WHEN count(*) FILTER (WHERE network_type = '5G') > 0 THEN 100.0 * sum(fraud_flag) FILTER (WHERE network_type = '5G') / count(*) FILTER (WHERE network_type = '5G') END AS net_5g,
       CASE WHEN count(*) FILTER (WHERE network_type = 'WiFi') > 0 THEN 100.0 * sum(fraud_flag) FILTER (WHERE network_type = 'WiFi') / count(*) FILTER (WHERE network_type = 'WiFi') END AS net_wifi
FROM r WHERE device_type IS NOT NULL
GROUP BY device_type ORDER BY device_type
