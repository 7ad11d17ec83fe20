-- Batches of 100 per dataset file in line order.
WITH batched AS (
    SELECT msg_id, dataset, split,
           (row_number() OVER (PARTITION BY dataset, split ORDER BY line_no) - 1) AS k0
    FROM messages
)
SELECT msg_id, dataset, split, k0 // 100 AS batch_no, (k0 % 100)::INT AS batch_pos FROM batched
