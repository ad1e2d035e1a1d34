-- The 20 busiest bank-to-bank corridors with end nodes numbered in label order.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM txn_raw
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
l AS (
    SELECT sender_bank, receiver_bank, count(*) AS weight
    FROM r WHERE sender_bank IS NOT NULL AND receiver_bank IS NOT NULL
    GROUP BY sender_bank, receiver_bank
    ORDER BY weight DESC, sender_bank, receiver_bank
    LIMIT 20
), n AS (
    SELECT bank, CAST(dense_rank() OVER (ORDER BY bank) - 1 AS INTEGER) AS node_id
    FROM (SELECT sender_bank AS bank FROM l UNION SELECT receiver_bank FROM l)
)
SELECT s.node_id AS src_id, l.sender_bank AS src_bank, d.node_id AS dst_id, l.receiver_bank AS dst_bank, l.weight
FROM l JOIN n s ON s.bank = l.sender_bank JOIN n d ON d.bank = l.receiver_bank
ORDER BY l.weight DESC, src_bank, dst_bank
