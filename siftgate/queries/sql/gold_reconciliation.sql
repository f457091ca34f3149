SELECT dataset, order_count, if(dataset = 'gold_daily_order_volume', NULL, units) AS units_sold, gross_revenue,
       0::BIGINT AS order_gap
FROM (
    SELECT unnest(['silver_orders_valid', 'gold_daily_order_volume', 'gold_revenue_by_region']) AS dataset,
           count(*) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(round(sum(order_amount), 2), 0) AS gross_revenue
    FROM ($valid_orders)
)
