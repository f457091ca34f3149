WITH copies AS (
    SELECT file_name, copy_of FROM ($bronze_file_audit) WHERE copy_of IS NOT NULL
), judged AS (
    SELECT _source_file, $verdict_columns
    FROM (
        SELECT * EXCLUDE (is_duplicate_order_id), $duplicate_flag
        FROM ($silver_lenient_typing) WHERE _source_file NOT IN (SELECT file_name FROM copies)
    )
)
SELECT _source_file, recalled_copies, count(*) AS records_checked,
       count(*) FILTER (quality_status = 'PASS') AS released_orders,
       round(sum(if(quality_status = 'PASS', order_amount, 0)), 2) AS released_revenue
FROM judged
JOIN (SELECT copy_of AS _source_file, count(*) AS recalled_copies FROM copies GROUP BY ALL) USING (_source_file)
GROUP BY ALL
