-- Signed MD5 feature hashing of clean tokens, unit length per message and field.
WITH clean AS (
    SELECT msg_id, split, line_no,
           CASE WHEN subject IS NULL OR subject IN ('NaN', '"NaN"') THEN '' ELSE subject END AS subject,
           CASE WHEN body IS NULL OR body IN ('NaN', '"NaN"') THEN '' ELSE body END AS body,
           CASE lower(regexp_replace(label, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'))
               WHEN '0' THEN 'spam' WHEN '1' THEN 'ham'
               WHEN 'spam' THEN 'spam' WHEN 'ham' THEN 'ham' END AS label
    FROM messages
    WHERE dataset = 'spam'
), cleaned AS (SELECT * FROM clean WHERE label IS NOT NULL), stop AS (
    SELECT list(DISTINCT w) AS words
    FROM (SELECT lower(regexp_replace(word, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS w
          FROM stop_words WHERE lang = 'en')
    WHERE w <> ''
),
toks AS (
        SELECT msg_id, 'subject' AS field, unnest(list_filter(regexp_extract_all(regexp_replace(subject, '[[:punct:]]', ' ', 'g'), '[^\t-\r\x1c-\x1f\x85\p{Z}]+'), lambda t: NOT list_contains(stop.words, lower(t)))) AS t FROM cleaned, stop
        UNION ALL
        SELECT msg_id, 'body' AS field, unnest(list_filter(regexp_extract_all(regexp_replace(body, '[[:punct:]]', ' ', 'g'), '[^\t-\r\x1c-\x1f\x85\p{Z}]+'), lambda t: NOT list_contains(stop.words, lower(t)))) AS t FROM cleaned, stop
),
signed AS (
    SELECT msg_id, field,
           CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS h
    FROM (SELECT msg_id, field, ('0x' || substr(md5(t), 1, 8))::BIGINT AS u FROM toks)
),
tf AS (
    SELECT msg_id, field, abs(h) % 1048576 AS feature,
           sum(CASE WHEN h >= 0 THEN 1 ELSE -1 END) AS s
    FROM signed GROUP BY ALL HAVING sum(CASE WHEN h >= 0 THEN 1 ELSE -1 END) <> 0
),
feats AS (
    SELECT msg_id, field, feature, s / sqrt(sum(s * s) OVER (PARTITION BY msg_id, field)) AS value
    FROM tf
)
SELECT msg_id, field, feature, value FROM feats
