-- Audit of all landed rows: shape, duplicates, label rate and unparseable timestamps.
WITH p AS (
    SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS et
    FROM txn_raw
), a AS (
    SELECT count(*) AS n, count(DISTINCT transaction_id) AS ids, sum(fraud_flag) AS fr,
           count(*) FILTER (WHERE et IS NULL) AS nt,
           count(*) FILTER (WHERE timestamp IS NOT NULL AND et IS NULL) AS ct
    FROM p
), d AS (SELECT count(*) AS dr FROM (SELECT DISTINCT * FROM txn_raw))
SELECT 'rows' AS metric, CAST(n AS DECIMAL(38,3)) AS value FROM a
UNION ALL SELECT 'columns', CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'txn_raw') AS DECIMAL(38,3))
UNION ALL SELECT 'duplicate_rows', CAST(n - (SELECT dr FROM d) AS DECIMAL(38,3)) FROM a
UNION ALL SELECT 'duplicate_ids', CAST(n - ids AS DECIMAL(38,3)) FROM a
UNION ALL SELECT 'fraud_cases', CAST(fr AS DECIMAL(38,3)) FROM a
UNION ALL SELECT 'fraud_rate_pct', CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(fr AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(38,3)) FROM a
UNION ALL SELECT 'null_timestamps', CAST(nt AS DECIMAL(38,3)) FROM a
UNION ALL SELECT 'coerced_timestamps', CAST(ct AS DECIMAL(38,3)) FROM a
