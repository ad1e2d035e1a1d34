-- Longest stretches of neighbouring failed payments of each sending bank.
WITH r AS (
    SELECT * FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
), e AS (
    SELECT sender_bank, transaction_id, amount_inr, coalesce(transaction_status = 'FAILED', false) AS failed,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t
    FROM r WHERE sender_bank IS NOT NULL
), n AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY sender_bank ORDER BY t, transaction_id ROWS UNBOUNDED PRECEDING) AS run
    FROM e WHERE t IS NOT NULL
)
SELECT sender_bank, arg_min(transaction_id, (t, transaction_id)) AS first_transaction_id, min(t) AS run_start, max(t) AS run_end,
       count(*) AS failed_payments, coalesce(sum(amount_inr), 0)::BIGINT AS value
FROM n WHERE failed GROUP BY sender_bank, run
