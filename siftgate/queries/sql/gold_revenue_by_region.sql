SELECT region, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
       round(sum(order_amount), 2) AS gross_revenue
FROM ($valid_orders)
GROUP BY region
