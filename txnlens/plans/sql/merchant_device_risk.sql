-- Fraud per merchant (payee outside P2P) and per device over the current transactions.
WITH r AS (
    SELECT * FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
), e AS (
    SELECT 'merchant' AS entity_type, payee_id AS entity_id, payer_id, amount_inr, fraud_flag FROM r WHERE upper(trim(transaction_type)) <> 'P2P'
    UNION ALL
    SELECT 'device', device_id, payer_id, amount_inr, fraud_flag FROM r JOIN txn_devices USING (transaction_id) WHERE device_id IS NOT NULL
)
SELECT entity_type, entity_id, count(*) AS transactions, count(DISTINCT payer_id) AS payers, coalesce(sum(amount_inr), 0) AS value,
       sum(fraud_flag) AS fraud_cases,
       CAST(CAST((200000 * CAST(sum(fraud_flag) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3)) AS fraud_rate
FROM e GROUP BY entity_type, entity_id
