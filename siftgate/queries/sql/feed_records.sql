SELECT file_name, line_no, landed_at, line_text, record IS NULL AS is_malformed, texts, kinds
FROM ($feed_lines)
LEFT JOIN (
    SELECT file_name, line_no, map_from_entries(list((field_name, text))) AS texts,
           map_from_entries(list((field_name, json_kind))) AS kinds
    FROM ($feed_fields) GROUP BY ALL
) USING (file_name, line_no)
WHERE NOT is_blank
