-- Distinct training terms indexed in code-point order from 0.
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
idf AS (SELECT term, df, ln((1 + n) / (1 + df)) + 1 AS idf FROM dfs, n_train)
SELECT term, row_number() OVER (ORDER BY term COLLATE "C") - 1 AS term_index FROM dfs
