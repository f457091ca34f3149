SELECT ['MRS', 'MR', 'MS', 'M', 'RS', 'R', 'S', 'ALL'][grouping(order_month, region, status) + 1] AS grain,
       order_month, region, status, count(*) AS order_count, sum(quantity)::BIGINT AS units_sold,
       count(DISTINCT customer_id) AS active_customers, round(sum(order_amount), 2) AS gross_revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM ($approved_orders))
GROUP BY CUBE (order_month, region, status)
HAVING count(*) > 0
