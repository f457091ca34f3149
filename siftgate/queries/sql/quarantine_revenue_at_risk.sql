SELECT region, date_trunc('month', order_date)::DATE AS order_month,
       count(*) FILTER (quality_status = 'PASS') AS approved_rows,
       count(*) FILTER (quality_status = 'FAIL') AS held_rows,
       count(*) FILTER (quality_status = 'FAIL' AND isfinite(order_amount) IS NOT TRUE) AS unpriced_rows,
       round(sum(if(quality_status = 'PASS' AND isfinite(order_amount), order_amount, 0)), 2) AS approved_revenue,
       round(sum(if(quality_status = 'FAIL' AND isfinite(order_amount), order_amount, 0)), 2) AS held_revenue
FROM ($judged_orders)
GROUP BY ALL
