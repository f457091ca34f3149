SELECT o.product_id, if(c.product_id IS NULL, 'UNKNOWN', 'RETIRED') AS finding, category, count(*) AS order_count,
       round(sum(order_amount), 2) AS gross_revenue, min(order_ts) AS first_order_ts
FROM ($approved_orders) AS o
LEFT JOIN product_catalog AS c ON o.product_id = c.product_id
WHERE c.product_id IS NULL OR order_date >= retired_on
GROUP BY ALL
