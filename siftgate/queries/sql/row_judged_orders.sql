SELECT *, $verdict_columns
FROM (SELECT *, false AS is_duplicate_order_id FROM ($typed_orders))
