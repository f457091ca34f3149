WITH RECURSIVE neighbours AS (
    SELECT order_id AS a, lag(order_id) OVER purchase AS b,
           epoch_us(order_ts) - lag(epoch_us(order_ts)) OVER purchase AS gap
    FROM ($typed_orders)
    WHERE trim(order_id, ' ') <> '' AND customer_id IS NOT NULL AND product_id IS NOT NULL
      AND quantity IS NOT NULL AND unit_price IS NOT NULL AND order_ts IS NOT NULL
    WINDOW purchase AS (PARTITION BY customer_id, product_id, quantity, unit_price ORDER BY order_ts, order_id)
), links AS (
    SELECT DISTINCT unnest([a, b]) AS here, unnest([b, a]) AS there FROM neighbours WHERE a <> b AND gap <= 300000000
), reached (order_id, origin) AS (
    SELECT here, here FROM links GROUP BY here HAVING here < min(there)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = order_id AND origin < there
)
SELECT order_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY order_id
