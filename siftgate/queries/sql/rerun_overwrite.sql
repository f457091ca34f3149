SELECT 'run-2' AS run_id, _source_file, count(*) AS failed_rows,
       count(*) FILTER (is_duplicate_order_id) AS duplicate_rows
FROM ($judged_feed)
WHERE quality_status = 'FAIL'
GROUP BY _source_file
