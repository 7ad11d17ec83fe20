-- Training classes with counts, sorted index and linear-model sign.
WITH clean AS (
    SELECT msg_id, split, line_no,
           CASE WHEN subject IS NULL OR subject IN ('NaN', '"NaN"') THEN '' ELSE subject END AS subject,
           CASE WHEN body IS NULL OR body IN ('NaN', '"NaN"') THEN '' ELSE body END AS body,
           CASE lower(regexp_replace(label, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'))
               WHEN '0' THEN 'spam' WHEN '1' THEN 'ham'
               WHEN 'spam' THEN 'spam' WHEN 'ham' THEN 'ham' END AS label
    FROM messages
    WHERE dataset = 'spam'
), cleaned AS (SELECT * FROM clean WHERE label IS NOT NULL),
c AS (SELECT label, count(*) AS n_train FROM cleaned WHERE split = 'train' GROUP BY label)
SELECT label, n_train, (row_number() OVER (ORDER BY label) - 1)::INT AS class_index,
       CASE WHEN row_number() OVER (ORDER BY label) = 1 THEN -1 ELSE 1 END AS sign
FROM c
