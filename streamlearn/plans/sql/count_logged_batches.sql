-- Per log: non-blank, batch, bad and blank line counts.
WITH lines AS (
    SELECT log_id, model, run_id, string_split(content, chr(10)) AS p FROM metric_logs
),
kept AS (
    SELECT log_id, model, run_id,
           CASE WHEN len(p) > 0 AND p[-1] = '' THEN p[1:len(p) - 1] ELSE p END AS p
    FROM lines
),
each_line AS (
    SELECT log_id, model, run_id, generate_subscripts(p, 1) AS line_no,
           regexp_replace(regexp_replace(unnest(p), '\r$', ''),
                          '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS t
    FROM kept
),
classified AS (
    SELECT *, t = '' AS blank, string_split_regex(t, ' +') AS f FROM each_line
),
batches AS (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY line_no) AS batch_no
    FROM classified
    WHERE NOT blank AND len(f) = 4
      AND len(list_filter(f, lambda x: regexp_full_match(x, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan)'))) = 4
),
counts AS (
    SELECT log_id,
           count(*) FILTER (WHERE NOT blank) AS n_nonblank,
           count(*) FILTER (WHERE blank) AS n_blank
    FROM classified GROUP BY log_id
),
nb AS (SELECT log_id, count(*) AS n_batches FROM batches GROUP BY log_id)
SELECT l.log_id, l.model, coalesce(n_nonblank, 0) AS n_nonblank, coalesce(n_batches, 0) AS n_batches,
       coalesce(n_nonblank, 0) - coalesce(n_batches, 0) AS n_bad, coalesce(n_blank, 0) AS n_blank
FROM metric_logs l LEFT JOIN counts USING (log_id) LEFT JOIN nb USING (log_id)
