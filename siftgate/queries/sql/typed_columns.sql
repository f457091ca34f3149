-- Columns: the nine order fields of raw_orders or order_fixes in their Silver types.
order_id, customer_id, $order_instant AS order_ts, upper(region) AS region, product_id,
try_cast(quantity AS INTEGER) AS quantity, unit_price, coalesce(discount_amount, 0) AS discount_amount,
upper(status) AS status
