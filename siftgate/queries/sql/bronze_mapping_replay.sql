WITH sent AS MATERIALIZED (
    SELECT file_name, line_no, $feed_text_columns, texts['qty'] AS qty, texts['sales_area'] AS sales_area
    FROM ($feed_records)
), filled AS (
    SELECT * REPLACE (coalesce(quantity, qty) AS quantity, coalesce(region, sales_area) AS region),
           quantity IS NULL AND qty IS NOT NULL OR region IS NULL AND sales_area IS NOT NULL AS is_filled
    FROM sent
), old AS (
    SELECT *, $verdict_columns FROM (SELECT file_name, line_no, $feed_typed_columns, $duplicate_flag FROM sent)
), new AS (
    SELECT *, $verdict_columns
    FROM (SELECT file_name, line_no, is_filled, $feed_typed_columns, $duplicate_flag FROM filled)
)
SELECT file_name AS _source_file, new.order_id, new.region, new.quantity, new.order_amount,
       old.reason_codes AS old_reason_codes, new.reason_codes, new.quality_status
FROM new JOIN old USING (file_name, line_no)
WHERE is_filled
