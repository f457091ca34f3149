-- The top-level fields of every line that is a JSON object; the last of a repeated name counts.
SELECT file_name, line_no, landed_at, member.key AS field_name, member.value ->> '$' AS text,
       CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float' WHEN 'BIGINT' THEN 'integer'
                        WHEN 'UBIGINT' THEN 'integer' ELSE lower(member.type) END AS json_kind
FROM ($feed_lines) AS lines, json_each(lines.record) AS member
QUALIFY row_number() OVER (PARTITION BY file_name, line_no, member.key ORDER BY member.id DESC) = 1
