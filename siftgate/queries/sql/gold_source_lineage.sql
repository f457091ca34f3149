SELECT order_date, _source_system, _source_file, count(*) AS order_count,
       round(sum(order_amount), 2) AS gross_revenue, max(_ingestion_ts) AS last_ingested_at
FROM ($approved_orders)
GROUP BY ALL
