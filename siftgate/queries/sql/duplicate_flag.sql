-- Column: whether another row has the same order_id.
count(*) OVER (PARTITION BY order_id) > 1 AS is_duplicate_order_id
