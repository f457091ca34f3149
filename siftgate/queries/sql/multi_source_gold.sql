WITH together AS (
    SELECT *, 'raw_orders' AS source_table FROM ($typed_orders)
    UNION ALL BY NAME
    SELECT * EXCLUDE (is_duplicate_order_id), 'order_feed' AS source_table FROM ($silver_lenient_typing)
    UNION ALL BY NAME
    SELECT *, 'invoice_csv' AS source_table FROM ($typed_invoices)
)
SELECT source_table, region, count(*) AS records_checked, count(*) FILTER (is_duplicate_order_id) AS duplicate_rows,
       count(*) FILTER (quality_status = 'PASS') AS order_count,
       sum(if(quality_status = 'PASS', quantity, 0))::BIGINT AS units_sold,
       round(sum(if(quality_status = 'PASS', order_amount, 0)), 2) AS gross_revenue
FROM (SELECT *, $verdict_columns FROM (SELECT *, $duplicate_flag FROM together))
GROUP BY ALL
