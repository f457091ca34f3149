SELECT 'bronze_orders' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL
SELECT unnest(['silver_orders', 'silver_orders_valid', 'quarantine_orders', 'schema_quality_checks',
               'quality_metrics_summary', 'gold_daily_order_volume', 'gold_revenue_by_region']), 0
