WITH together AS (
    SELECT * FROM ($typed_orders)
    UNION ALL BY NAME
    SELECT * EXCLUDE (is_duplicate_order_id) FROM ($silver_lenient_typing)
), gated AS MATERIALIZED (
    SELECT order_id, customer_id, order_ts, order_amount
    FROM (SELECT *, $verdict_columns FROM (SELECT *, $duplicate_flag FROM together))
    WHERE quality_status = 'PASS'
), runs (run_id, step) AS (
    VALUES ('run-3', 2), ('run-4', 1)
), winners AS MATERIALIZED (
    SELECT *, $verdict_columns
    FROM (
        SELECT run_id, $typed_columns, false AS is_duplicate_order_id, fix_kind
        FROM ($usable_fixes) JOIN runs ON fix_id % step = 0
        QUALIFY row_number() OVER (PARTITION BY run_id, order_id ORDER BY sent_at DESC, fix_id DESC) = 1
    )
), versions AS (
    SELECT 'run-1' AS run_id, order_id, customer_id, order_ts, order_amount FROM ($valid_orders)
    UNION ALL
    SELECT 'run-2', * FROM gated
    UNION ALL
    SELECT * FROM (SELECT run_id, gated.* FROM gated, runs)
    ANTI JOIN (SELECT * FROM winners WHERE fix_kind = 'DELETE' OR quality_status = 'PASS') USING (run_id, order_id)
    UNION ALL
    SELECT run_id, order_id, customer_id, order_ts, order_amount
    FROM winners WHERE fix_kind = 'REPLACE' AND quality_status = 'PASS'
)
SELECT run_id, $daily_measures FROM versions GROUP BY ALL
