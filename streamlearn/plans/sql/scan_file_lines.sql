-- Lines of every raw CSV file; a final line break adds no line.
WITH parts AS (
    SELECT file_id, string_split_regex(content, '\r\n|\n|\r') AS p FROM csv_files
),
trimmed AS (
    SELECT file_id, CASE WHEN p[-1] = '' THEN p[1:len(p) - 1] ELSE p END AS p FROM parts
)
SELECT file_id, generate_subscripts(p, 1)::BIGINT AS line_no, unnest(p) AS line FROM trimmed
