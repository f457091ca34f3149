WITH places AS (
    SELECT file_name, line_no, line_text, row_number() OVER (file ORDER BY line_no) AS line_position,
           (min(landed_at) OVER file AT TIME ZONE 'UTC')::DATE || '/orders/' || file_name AS source_path
    FROM order_feed WINDOW file AS (PARTITION BY file_name)
), judged AS (
    SELECT file_name, line_no, order_id, $verdict_columns
    FROM (
        SELECT file_name, line_no, $feed_typed_columns, $duplicate_flag
        FROM (SELECT file_name, line_no, $feed_text_columns FROM ($feed_records))
    )
)
SELECT source_path, line_position, line_text, order_id, reason_codes
FROM places JOIN judged USING (file_name, line_no)
WHERE quality_status = 'FAIL'
