-- Columnar envelopes of 100 messages per dataset file in line order.
WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY dataset, split ORDER BY line_no) - 1) // 100 AS batch_no
    FROM messages
)
SELECT dataset, split, batch_no, count(*)::INT AS n_records, min(line_no) AS first_line_no,
       to_json({'ids': list(msg_id ORDER BY line_no), 'feature0': list(subject ORDER BY line_no),
                'feature1': list(body ORDER BY line_no), 'feature2': list(label ORDER BY line_no)})::VARCHAR AS envelope
FROM batched GROUP BY dataset, split, batch_no
