WITH files AS (
    SELECT file_name, min(landed_at) AS landed_at, count(record) AS record_lines,
           count(*) FILTER (record IS NULL AND NOT is_blank) AS malformed_lines,
           count(*) FILTER (is_blank) AS blank_lines, list(line_text ORDER BY line_no) AS content
    FROM ($feed_lines) GROUP BY file_name
)
SELECT * EXCLUDE (content),
       nullif(first_value(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name), file_name) AS copy_of
FROM files
