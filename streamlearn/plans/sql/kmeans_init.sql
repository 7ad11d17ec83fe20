-- Seeded k-means++ (k = 2, seed = 0) over training TF-IDF vectors: round 0 takes
-- the smallest u, round 1 the smallest -ln(u) / D2 among candidates with D2 > 0.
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
terms AS (SELECT msg_id, split, unnest(list_filter(regexp_extract_all(lower(body), '[\p{L}\p{N}_]{2,}'), lambda t: NOT list_contains(stop.words, t))) AS term FROM cleaned, stop),
n_train AS (SELECT count(*) AS n FROM cleaned WHERE split = 'train'),
dfs AS (SELECT term, count(DISTINCT msg_id) AS df FROM terms WHERE split = 'train' GROUP BY term),
idf AS (SELECT term, df, ln((1 + n) / (1 + df)) + 1 AS idf FROM dfs, n_train),
counts AS (SELECT msg_id, term, count(*) AS c FROM terms GROUP BY ALL),
weighted AS (SELECT msg_id, term, c * idf AS w FROM counts JOIN idf USING (term)),
vectors AS (SELECT msg_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY msg_id)) AS weight FROM weighted),
cand AS (SELECT DISTINCT v.msg_id FROM vectors v JOIN cleaned c USING (msg_id) WHERE c.split = 'train'),
u0 AS (
    SELECT msg_id, (('0x' || substr(md5('0:0:' || msg_id), 1, 8))::BIGINT + 0.5) / 4294967296 AS u FROM cand
),
c0 AS (SELECT arg_min(msg_id, (u, msg_id)) AS msg_id FROM u0),
centre AS (SELECT term, weight AS c FROM vectors WHERE msg_id = (SELECT msg_id FROM c0)),
c_norm AS (SELECT sum(c * c) AS cn FROM centre),
x_norm AS (SELECT msg_id, sum(weight * weight) AS xn FROM vectors JOIN cand USING (msg_id) GROUP BY msg_id),
dots AS (
    SELECT v.msg_id, sum(v.weight * ce.c) AS d
    FROM vectors v JOIN centre ce USING (term) JOIN cand USING (msg_id) GROUP BY v.msg_id
),
d2 AS (SELECT x.msg_id, x.xn - 2 * coalesce(dots.d, 0) + c_norm.cn AS d2 FROM x_norm x CROSS JOIN c_norm LEFT JOIN dots USING (msg_id)),
u1 AS (
    SELECT msg_id, (('0x' || substr(md5('0:1:' || msg_id), 1, 8))::BIGINT + 0.5) / 4294967296 AS u FROM cand
),
c1 AS (
    SELECT arg_min(msg_id, (-ln(u) / d2, msg_id)) AS msg_id
    FROM d2 JOIN u1 USING (msg_id) WHERE round(d2, 9) > 0
),
chosen AS (SELECT 0 AS cluster, msg_id FROM c0 UNION ALL SELECT 1 AS cluster, msg_id FROM c1 WHERE msg_id IS NOT NULL)
SELECT chosen.cluster::INT AS cluster, v.msg_id, v.term, v.weight AS value
FROM chosen JOIN vectors v USING (msg_id)
