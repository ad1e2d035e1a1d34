-- Sorted label codes of the ten categorical columns for every current transaction.
-- Per column, null reads as the text 'nan'; distinct texts in code-point order get 0..k-1.
WITH r AS (
    SELECT * FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
t AS (
    SELECT transaction_id,
           coalesce(CAST(transaction_type AS VARCHAR), 'nan') AS transaction_type,
           coalesce(CAST(merchant_category AS VARCHAR), 'nan') AS merchant_category,
           coalesce(CAST(sender_bank AS VARCHAR), 'nan') AS sender_bank,
           coalesce(CAST(receiver_bank AS VARCHAR), 'nan') AS receiver_bank,
           coalesce(CAST(sender_age_group AS VARCHAR), 'nan') AS sender_age_group,
           coalesce(CAST(receiver_age_group AS VARCHAR), 'nan') AS receiver_age_group,
           coalesce(CAST(sender_state AS VARCHAR), 'nan') AS sender_state,
           coalesce(CAST(device_type AS VARCHAR), 'nan') AS device_type,
           coalesce(CAST(network_type AS VARCHAR), 'nan') AS network_type,
           coalesce(CAST(day_of_week AS VARCHAR), 'nan') AS day_of_week
    FROM r
)
SELECT transaction_id,
       CAST(dense_rank() OVER (ORDER BY transaction_type COLLATE C) - 1 AS DOUBLE) AS transaction_type_enc,
       CAST(dense_rank() OVER (ORDER BY merchant_category COLLATE C) - 1 AS DOUBLE) AS merchant_category_enc,
       CAST(dense_rank() OVER (ORDER BY sender_bank COLLATE C) - 1 AS DOUBLE) AS sender_bank_enc,
       CAST(dense_rank() OVER (ORDER BY receiver_bank COLLATE C) - 1 AS DOUBLE) AS receiver_bank_enc,
       CAST(dense_rank() OVER (ORDER BY sender_age_group COLLATE C) - 1 AS DOUBLE) AS sender_age_group_enc,
       CAST(dense_rank() OVER (ORDER BY receiver_age_group COLLATE C) - 1 AS DOUBLE) AS receiver_age_group_enc,
       CAST(dense_rank() OVER (ORDER BY sender_state COLLATE C) - 1 AS DOUBLE) AS sender_state_enc,
       CAST(dense_rank() OVER (ORDER BY device_type COLLATE C) - 1 AS DOUBLE) AS device_type_enc,
       CAST(dense_rank() OVER (ORDER BY network_type COLLATE C) - 1 AS DOUBLE) AS network_type_enc,
       CAST(dense_rank() OVER (ORDER BY day_of_week COLLATE C) - 1 AS DOUBLE) AS day_of_week_enc
FROM t
