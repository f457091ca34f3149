-- The rows and money in each of the eight tables after a run over the order files.
WITH judged AS ($judged_feed), passed AS (SELECT * FROM judged WHERE quality_status = 'PASS')
SELECT 'bronze_orders' AS table_name, 'bronze/orders' AS dataset, count(*) AS row_count, NULL::DOUBLE AS amount
FROM judged
UNION ALL
SELECT 'silver_orders', 'silver/orders', count(*), NULL FROM judged
UNION ALL
SELECT 'silver_orders_valid', 'silver/orders_valid', count(*), round(sum(order_amount), 2) FROM passed
UNION ALL
SELECT 'quarantine_orders', 'quarantine/orders', count(*), round(sum(order_amount), 2)
FROM judged WHERE quality_status = 'FAIL'
UNION ALL
SELECT 'schema_quality_checks', 'quality/schema_checks', sum(checks)::BIGINT, NULL FROM ($feed_schema_results)
UNION ALL
SELECT 'quality_metrics_summary', 'quality/metrics_summary', count(*), NULL FROM ($staged_table_run)
UNION ALL
SELECT 'gold_daily_order_volume', 'gold/daily_order_volume', count(DISTINCT (order_ts AT TIME ZONE 'UTC')::DATE),
       round(sum(order_amount), 2)
FROM passed
UNION ALL
SELECT 'gold_revenue_by_region', 'gold/revenue_by_region', count(DISTINCT region), round(sum(order_amount), 2)
FROM passed
