-- Batches the replay sends: a batch needs at least 99 rows.
WITH batched AS (
    SELECT msg_id, dataset, split,
           (row_number() OVER (PARTITION BY dataset, split ORDER BY line_no) - 1) AS k0
    FROM messages
),
b AS (SELECT msg_id, dataset, split, k0 // 100 AS batch_no FROM batched)
SELECT msg_id, dataset, split, batch_no FROM b
QUALIFY count(*) OVER (PARTITION BY dataset, split, batch_no) >= 99
