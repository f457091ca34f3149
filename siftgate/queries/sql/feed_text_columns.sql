-- Columns: the nine order fields of a feed record as text.
texts['order_id'] AS order_id, texts['customer_id'] AS customer_id, texts['order_ts'] AS order_ts,
texts['region'] AS region, texts['product_id'] AS product_id, texts['quantity'] AS quantity,
texts['unit_price'] AS unit_price, texts['discount_amount'] AS discount_amount, texts['status'] AS status
