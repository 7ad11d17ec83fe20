-- Long series: one row per log, batch and metric.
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
parsed AS (
    SELECT log_id, batch_no, model, f[1]::DOUBLE AS precision, f[2]::DOUBLE AS recall,
           f[3]::DOUBLE AS f1, f[4]::DOUBLE AS accuracy
    FROM batches
)
SELECT log_id, batch_no, metric, model, value
FROM (UNPIVOT parsed ON precision, recall, f1, accuracy INTO NAME metric VALUE value)
