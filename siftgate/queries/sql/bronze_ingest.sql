SELECT $feed_text_columns, if(is_malformed, line_text, NULL) AS malformed_line, file_name AS _source_file,
       'retail_orders' AS _source_system
FROM ($feed_records)
