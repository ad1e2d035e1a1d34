-- Null count and null percentage of every column of the landed table.
WITH t AS (SELECT count(*) AS n FROM txn_raw)
SELECT 'transaction_id' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "transaction_id" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'timestamp' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "timestamp" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'transaction_type' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "transaction_type" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'merchant_category' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "merchant_category" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'amount_inr' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "amount_inr" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'transaction_status' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "transaction_status" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'sender_age_group' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "sender_age_group" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'receiver_age_group' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "receiver_age_group" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'sender_state' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "sender_state" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'sender_bank' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "sender_bank" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'receiver_bank' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "receiver_bank" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'device_type' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "device_type" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'network_type' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "network_type" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'fraud_flag' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "fraud_flag" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'hour_of_day' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "hour_of_day" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'day_of_week' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "day_of_week" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'is_weekend' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "is_weekend" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'payer_id' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "payer_id" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'payee_id' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "payee_id" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'ingested_at' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "ingested_at" IS NULL) AS x FROM txn_raw), t
UNION ALL
SELECT 'source_file' AS column_name, x AS null_count, CAST(CASE WHEN n > 0 THEN CAST((200000 * CAST(x AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 END AS DECIMAL(10,3)) AS null_pct FROM (SELECT count(*) FILTER (WHERE "source_file" IS NULL) AS x FROM txn_raw), t
