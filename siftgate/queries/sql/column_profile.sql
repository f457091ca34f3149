WITH cells AS (
    SELECT quality_status,
           unnest(['order_id', 'customer_id', 'region', 'product_id', 'status', 'order_ts',
                   'quantity', 'unit_price', 'discount_amount']) AS column_name,
           unnest([order_id, customer_id, region, product_id, status, epoch_us(order_ts)::VARCHAR]) AS text,
           unnest([NULL, NULL, NULL, NULL, NULL, NULL, quantity, unit_price, discount_amount]) AS number
    FROM ($quality_gate)
)
SELECT quality_status, column_name, column_name <> 'discount_amount' AS required, count(*) AS row_count,
       count(*) - count(text) - count(number) AS null_count, count(*) FILTER (trim(text, ' ') = '') AS blank_count,
       count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
       min(number) FILTER (isfinite(number)) AS min_number, max(number) FILTER (isfinite(number)) AS max_number
FROM cells
GROUP BY quality_status, column_name
