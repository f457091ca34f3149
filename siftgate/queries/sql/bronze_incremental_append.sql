WITH loads AS (
    SELECT file_name AS _source_file,
           CASE WHEN min(landed_at) < TIMESTAMPTZ '2025-07-10 00:00:00Z' THEN 1
                WHEN min(landed_at) < TIMESTAMPTZ '2025-07-20 00:00:00Z' THEN 2 ELSE 3 END AS load_no
    FROM order_feed GROUP BY file_name
)
SELECT _source_file, load_no, count(*) AS row_count, count(malformed_line) AS malformed_rows
FROM ($bronze_ingest) JOIN loads USING (_source_file)
GROUP BY ALL
