-- Platform KPIs of the current rows as of every arrival day: for each day, the latest record per
-- transaction among all that had arrived by its end.
WITH days AS (SELECT DISTINCT CAST(ingested_at AS DATE) AS d FROM txn_raw),
seen AS (
    SELECT d, t.* FROM days JOIN txn_raw t ON CAST(t.ingested_at AS DATE) <= d
    QUALIFY row_number() OVER (PARTITION BY d, transaction_id ORDER BY ingested_at DESC) = 1
), a AS (
    SELECT d, count(*) AS n, sum(amount_inr) AS v, count(amount_inr) AS na, count(*) FILTER (WHERE transaction_status = 'SUCCESS') AS ok,
           sum(fraud_flag) AS fr, count(DISTINCT sender_state) AS states, count(DISTINCT sender_bank) AS banks
    FROM seen GROUP BY d
)
SELECT d AS snapshot_day, n AS total_transactions,
       CAST(CAST(sign(v) * ((2 * abs(CAST(v AS HUGEINT)) + 100000) // 200000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS total_value_crore,
       CAST(CASE WHEN na > 0 THEN sign(v) * ((2 * abs(CAST(v AS HUGEINT)) + na) // (2 * na)) END AS DECIMAL(38,0)) AS avg_transaction_value,
       CAST(CAST((20000 * CAST(ok AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS success_rate,
       CAST(CAST((200000 * CAST(fr AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3)) AS fraud_rate,
       states AS states_covered, banks AS banks_active
FROM a
