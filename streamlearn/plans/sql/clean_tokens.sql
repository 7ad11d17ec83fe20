-- Clean analyzer (punctuation to spaces, white-space split, stop words removed) of subject and body.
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
)
SELECT msg_id, list_filter(regexp_extract_all(regexp_replace(subject, '[[:punct:]]', ' ', 'g'), '[^\t-\r\x1c-\x1f\x85\p{Z}]+'), lambda t: NOT list_contains(stop.words, lower(t))) AS subject_tokens, list_filter(regexp_extract_all(regexp_replace(body, '[[:punct:]]', ' ', 'g'), '[^\t-\r\x1c-\x1f\x85\p{Z}]+'), lambda t: NOT list_contains(stop.words, lower(t))) AS body_tokens
FROM cleaned, stop
