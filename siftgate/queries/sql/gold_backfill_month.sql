SELECT *
FROM (
    SELECT *, false AS rebuilt FROM ($gold_daily_order_volume)
    UNION ALL
    SELECT $daily_measures, true FROM ($order_fix_upsert) GROUP BY order_date
)
WHERE rebuilt = (order_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31')
