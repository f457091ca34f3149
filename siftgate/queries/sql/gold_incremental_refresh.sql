WITH earlier AS (
    SELECT $daily_measures, list(order_id ORDER BY order_id) AS ids
    FROM (
        SELECT *, $verdict_columns
        FROM (SELECT *, $duplicate_flag FROM ($typed_orders) WHERE ingestion_date < DATE '2025-06-01')
    )
    WHERE quality_status = 'PASS'
    GROUP BY ALL
), later AS (
    SELECT $daily_measures, list(order_id ORDER BY order_id) AS ids FROM ($valid_orders) GROUP BY ALL
)
SELECT order_date, later.order_count, later.gross_revenue, later.active_customers,
       earlier.order_count AS old_order_count, earlier.gross_revenue AS old_gross_revenue,
       earlier.active_customers AS old_active_customers,
       CASE WHEN earlier.ids IS NULL THEN 'ADDED' WHEN later.ids IS NULL THEN 'REMOVED'
            WHEN earlier.ids = later.ids THEN 'UNCHANGED' ELSE 'RESTATED' END AS change_kind
FROM later FULL JOIN earlier USING (order_date)
