-- Two-by-two confusion counts per classifier, zero cells included.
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
allf AS (
    SELECT msg_id, field, feature, s / sqrt(sum(s * s) OVER (PARTITION BY msg_id, field)) AS value
    FROM tf
),
feats AS (SELECT * FROM allf WHERE field = 'body'),
train AS (SELECT msg_id, label FROM cleaned WHERE split = 'train'),
classes AS (SELECT label, count(*) AS n_docs FROM train GROUP BY label),
sums AS (
    SELECT t.label, f.feature, sum(f.value) AS sum_x, sum(f.value * f.value) AS sum_x2
    FROM feats f JOIN train t USING (msg_id) GROUP BY ALL
),
model AS (
    SELECT label, feature, n_docs, sum_x, sum_x2, sum_x / n_docs AS mean,
           greatest(sum_x2 / n_docs - (sum_x / n_docs) * (sum_x / n_docs), 0) AS var
    FROM sums JOIN classes USING (label)
),
n_all AS (SELECT sum(n_docs) AS n FROM classes),
pooled AS (
    SELECT feature, greatest(sum(sum_x2) / n - (sum(sum_x) / n) * (sum(sum_x) / n), 0) AS v
    FROM sums, n_all GROUP BY feature, n
),
eps AS (SELECT CASE WHEN max(v) > 0 THEN 1e-9 * max(v) ELSE 1e-9 END AS e FROM pooled),
a AS (SELECT DISTINCT feature FROM model),
grid AS (
    SELECT c.label, a.feature, coalesce(m.mean, 0) AS m, coalesce(m.var, 0) + eps.e AS v
    FROM classes c CROSS JOIN a CROSS JOIN eps
    LEFT JOIN model m ON m.label = c.label AND m.feature = a.feature
),
test AS (SELECT msg_id, label FROM cleaned WHERE split = 'test'),
x AS (SELECT msg_id, feature, value FROM feats),
scores AS (
    -- Direct form: every test row against every feature of A, x = 0 where absent.
    SELECT t.msg_id, g.label AS cls,
           -0.5 * sum(ln(2 * pi() * g.v) + (coalesce(x.value, 0) - g.m) * (coalesce(x.value, 0) - g.m) / g.v) AS ll
    FROM test t CROSS JOIN grid g
    LEFT JOIN x ON x.msg_id = t.msg_id AND x.feature = g.feature
    GROUP BY ALL
),
joint AS (
    SELECT s.msg_id, s.cls, s.ll + ln(c.n_docs / n_all.n) AS score
    FROM scores s JOIN classes c ON c.label = s.cls CROSS JOIN n_all
),
predictions AS (
    SELECT t.msg_id, t.label, first(j.cls ORDER BY j.score DESC, j.cls) AS prediction
    FROM test t JOIN joint j USING (msg_id) GROUP BY t.msg_id, t.label
),
latest AS (
    SELECT model, arg_max(version_id, (committed_at, version_id)) AS version_id
    FROM model_versions WHERE committed_at IS NOT NULL GROUP BY model
),
stored AS (
    SELECT DISTINCT l.model, w.feature, w.weight
    FROM model_weights w JOIN latest l USING (version_id)
    WHERE w.label = 'spam'
),
bias AS (
    SELECT m.model, coalesce(sum(s.weight), 0) AS b
    FROM (VALUES ('perceptron'), ('sgd')) AS m(model)
    LEFT JOIN stored s ON s.model = m.model AND s.feature IS NULL GROUP BY m.model
),
dots AS (
    SELECT s.model, f.msg_id, sum(f.value * s.weight) AS dot
    FROM allf f JOIN stored s
      ON s.feature = f.feature AND f.field = CASE s.model WHEN 'perceptron' THEN 'subject' ELSE 'body' END
    GROUP BY ALL
),
linear AS (
    SELECT b.model, t.msg_id, t.label,
           CASE WHEN b.b + coalesce(d.dot, 0) > 0 THEN 'spam' ELSE 'ham' END AS prediction
    FROM test t CROSS JOIN bias b LEFT JOIN dots d ON d.model = b.model AND d.msg_id = t.msg_id
),
preds AS (
    SELECT 'gaussian' AS model, msg_id, label, prediction FROM predictions
    UNION ALL SELECT model, msg_id, label, prediction FROM linear
),
counts AS (SELECT model, count(*) AS n,
    count(*) FILTER (WHERE label = 'ham' AND prediction = 'ham') AS tp,
    count(*) FILTER (WHERE label <> 'ham' AND prediction = 'ham') AS fp,
    count(*) FILTER (WHERE label = 'ham' AND prediction <> 'ham') AS fn,
    count(*) FILTER (WHERE label <> 'ham' AND prediction <> 'ham') AS tn FROM preds GROUP BY model),
cell_grid AS (
    SELECT m.model, l.label, p.prediction
    FROM (VALUES ('gaussian'), ('perceptron'), ('sgd')) AS m(model),
         (VALUES ('ham'), ('spam')) AS l(label),
         (VALUES ('ham'), ('spam')) AS p(prediction)
),
cells AS (SELECT model, label, prediction, count(*) AS n FROM preds GROUP BY ALL)
SELECT g.model, g.label, g.prediction, coalesce(c.n, 0) AS n
FROM cell_grid g LEFT JOIN cells c USING (model, label, prediction)
