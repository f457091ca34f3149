SELECT order_date, order_count, active_customers, gross_revenue,
       row_number() OVER (ORDER BY order_date) AS report_row
FROM ($gold_daily_order_volume)
