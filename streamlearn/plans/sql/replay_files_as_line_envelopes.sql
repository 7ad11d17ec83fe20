-- Each raw CSV file's lines, terminators kept as '\n', in JSON arrays of 100 lines.
WITH parts AS (
    SELECT file_id, string_split_regex(content, '\r\n|\n|\r') AS p FROM csv_files
),
trimmed AS (
    SELECT file_id, CASE WHEN p[-1] = '' THEN p[1:len(p) - 1] ELSE p END AS p FROM parts
),
numbered AS (
    SELECT file_id, generate_subscripts(p, 1) AS line_no, unnest(p) AS line FROM trimmed
)
SELECT file_id, ((line_no - 1) // 100)::BIGINT AS batch_no, count(*)::INT AS n_lines,
       to_json(list(line || chr(10) ORDER BY line_no))::VARCHAR AS envelope
FROM numbered GROUP BY file_id, (line_no - 1) // 100
