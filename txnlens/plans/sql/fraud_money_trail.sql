-- Accounts reached by the money of fraudulent payments over chains of later payments.
WITH RECURSIVE r AS (
    SELECT * FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
), p AS (
    SELECT * FROM (
        SELECT payer_id, payee_id, amount_inr, coalesce(fraud_flag = 1, false) AS fraud,
               CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t
        FROM r WHERE transaction_status = 'SUCCESS' AND payee_id IS NOT NULL)
    WHERE t IS NOT NULL
), arrivals AS (
    SELECT payee_id AS account_id, t FROM p WHERE fraud
    UNION
    SELECT p.payee_id, p.t FROM arrivals a JOIN p ON p.payer_id = a.account_id AND p.t > a.t
), f AS (
    SELECT account_id, min(t) AS since FROM arrivals GROUP BY account_id
)
SELECT payee_id AS account_id, min(t) AS reached_at, count(*) AS tainted_payments, coalesce(sum(amount_inr), 0)::BIGINT AS tainted_value, bool_or(fraud) AS direct
FROM p LEFT JOIN f ON f.account_id = p.payer_id
WHERE fraud OR t > since GROUP BY payee_id
