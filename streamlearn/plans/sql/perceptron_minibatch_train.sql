-- Perceptron by five full-batch steps over hashed subject features:
-- every margin uses the previous weights; the mean update over the active rows is one step.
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
),
train_y AS (SELECT msg_id, CASE WHEN label = 'spam' THEN 1.0 ELSE -1.0 END AS y FROM cleaned WHERE split = 'train'),
n_train AS (SELECT count(*)::DOUBLE AS n FROM train_y),
x AS (SELECT f.msg_id, f.feature, f.value FROM feats f JOIN train_y USING (msg_id)),
w0 AS (SELECT NULL::BIGINT AS feature, 0.0::DOUBLE AS weight WHERE false),
b0 AS (SELECT 0.0::DOUBLE AS b),
score1 AS (
    SELECT t.msg_id, t.y, (SELECT b FROM b0) + coalesce(sum(x.value * w.weight), 0) AS score
    FROM train_y t LEFT JOIN x ON x.msg_id = t.msg_id LEFT JOIN w0 w ON w.feature = x.feature
    GROUP BY t.msg_id, t.y
),
active1 AS (SELECT msg_id, y FROM score1 WHERE y * score <= 0),
grad1 AS (
    SELECT x.feature, sum(a.y * x.value) / (SELECT n FROM n_train) AS g
    FROM active1 a JOIN x USING (msg_id) GROUP BY x.feature
),
w1 AS (
    SELECT coalesce(p.feature, g.feature) AS feature,
           1.0 * coalesce(p.weight, 0) + 1.0 * coalesce(g.g, 0) AS weight
    FROM w0 p FULL OUTER JOIN grad1 g ON p.feature = g.feature
),
b1 AS (
    SELECT (SELECT b FROM b0) + 1.0 * coalesce((SELECT sum(y) FROM active1), 0) / (SELECT n FROM n_train) AS b
),
score2 AS (
    SELECT t.msg_id, t.y, (SELECT b FROM b1) + coalesce(sum(x.value * w.weight), 0) AS score
    FROM train_y t LEFT JOIN x ON x.msg_id = t.msg_id LEFT JOIN w1 w ON w.feature = x.feature
    GROUP BY t.msg_id, t.y
),
active2 AS (SELECT msg_id, y FROM score2 WHERE y * score <= 0),
grad2 AS (
    SELECT x.feature, sum(a.y * x.value) / (SELECT n FROM n_train) AS g
    FROM active2 a JOIN x USING (msg_id) GROUP BY x.feature
),
w2 AS (
    SELECT coalesce(p.feature, g.feature) AS feature,
           1.0 * coalesce(p.weight, 0) + 1.0 * coalesce(g.g, 0) AS weight
    FROM w1 p FULL OUTER JOIN grad2 g ON p.feature = g.feature
),
b2 AS (
    SELECT (SELECT b FROM b1) + 1.0 * coalesce((SELECT sum(y) FROM active2), 0) / (SELECT n FROM n_train) AS b
),
score3 AS (
    SELECT t.msg_id, t.y, (SELECT b FROM b2) + coalesce(sum(x.value * w.weight), 0) AS score
    FROM train_y t LEFT JOIN x ON x.msg_id = t.msg_id LEFT JOIN w2 w ON w.feature = x.feature
    GROUP BY t.msg_id, t.y
),
active3 AS (SELECT msg_id, y FROM score3 WHERE y * score <= 0),
grad3 AS (
    SELECT x.feature, sum(a.y * x.value) / (SELECT n FROM n_train) AS g
    FROM active3 a JOIN x USING (msg_id) GROUP BY x.feature
),
w3 AS (
    SELECT coalesce(p.feature, g.feature) AS feature,
           1.0 * coalesce(p.weight, 0) + 1.0 * coalesce(g.g, 0) AS weight
    FROM w2 p FULL OUTER JOIN grad3 g ON p.feature = g.feature
),
b3 AS (
    SELECT (SELECT b FROM b2) + 1.0 * coalesce((SELECT sum(y) FROM active3), 0) / (SELECT n FROM n_train) AS b
),
score4 AS (
    SELECT t.msg_id, t.y, (SELECT b FROM b3) + coalesce(sum(x.value * w.weight), 0) AS score
    FROM train_y t LEFT JOIN x ON x.msg_id = t.msg_id LEFT JOIN w3 w ON w.feature = x.feature
    GROUP BY t.msg_id, t.y
),
active4 AS (SELECT msg_id, y FROM score4 WHERE y * score <= 0),
grad4 AS (
    SELECT x.feature, sum(a.y * x.value) / (SELECT n FROM n_train) AS g
    FROM active4 a JOIN x USING (msg_id) GROUP BY x.feature
),
w4 AS (
    SELECT coalesce(p.feature, g.feature) AS feature,
           1.0 * coalesce(p.weight, 0) + 1.0 * coalesce(g.g, 0) AS weight
    FROM w3 p FULL OUTER JOIN grad4 g ON p.feature = g.feature
),
b4 AS (
    SELECT (SELECT b FROM b3) + 1.0 * coalesce((SELECT sum(y) FROM active4), 0) / (SELECT n FROM n_train) AS b
),
score5 AS (
    SELECT t.msg_id, t.y, (SELECT b FROM b4) + coalesce(sum(x.value * w.weight), 0) AS score
    FROM train_y t LEFT JOIN x ON x.msg_id = t.msg_id LEFT JOIN w4 w ON w.feature = x.feature
    GROUP BY t.msg_id, t.y
),
active5 AS (SELECT msg_id, y FROM score5 WHERE y * score <= 0),
grad5 AS (
    SELECT x.feature, sum(a.y * x.value) / (SELECT n FROM n_train) AS g
    FROM active5 a JOIN x USING (msg_id) GROUP BY x.feature
),
w5 AS (
    SELECT coalesce(p.feature, g.feature) AS feature,
           1.0 * coalesce(p.weight, 0) + 1.0 * coalesce(g.g, 0) AS weight
    FROM w4 p FULL OUTER JOIN grad5 g ON p.feature = g.feature
),
b5 AS (
    SELECT (SELECT b FROM b4) + 1.0 * coalesce((SELECT sum(y) FROM active5), 0) / (SELECT n FROM n_train) AS b
)
SELECT 'spam' AS label, feature, weight FROM w5 WHERE weight <> 0
UNION ALL
SELECT 'spam' AS label, NULL::BIGINT AS feature, b FROM b5
