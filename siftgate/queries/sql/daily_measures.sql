-- Columns: daily Gold over approved orders, to be grouped by order_date.
(order_ts AT TIME ZONE 'UTC')::DATE AS order_date, count(DISTINCT order_id) AS order_count,
round(sum(order_amount), 2) AS gross_revenue, count(DISTINCT customer_id) AS active_customers
