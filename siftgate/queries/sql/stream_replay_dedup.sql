WITH events AS (SELECT $typed_columns FROM raw_orders)
SELECT DISTINCT * FROM events WHERE trim(order_id, ' ') <> ''
UNION ALL
SELECT * FROM events WHERE coalesce(trim(order_id, ' '), '') = ''
