WITH RECURSIVE clipped (product_id, row_count, prices, rounds) AS (
    SELECT product_id, count(*), list(unit_price), 0 FROM ($valid_orders) WHERE isfinite(unit_price) GROUP BY product_id
    UNION ALL
    SELECT product_id, row_count, [price FOR price IN prices IF abs(price - mean) <= reach] AS kept, rounds + 1
    FROM (SELECT *, list_avg(prices) AS mean, 3 * coalesce(list_stddev_samp(prices), 0) + 0.005 AS reach FROM clipped)
    WHERE len(kept) < len(prices)
)
SELECT product_id, row_count, len(prices) AS kept_rows, rounds, list_min(prices) AS low_price,
       list_max(prices) AS high_price, list_avg(prices) AS mean_price
FROM clipped
QUALIFY rounds = max(rounds) OVER (PARTITION BY product_id)
