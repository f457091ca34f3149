-- Columns: the nine order fields typed from their text.
order_id, customer_id, $order_instant AS order_ts, upper(region) AS region, product_id,
$quantity_from_text AS quantity,
if(regexp_full_match(unit_price, $number_pattern), try_cast(unit_price AS DOUBLE), NULL) AS unit_price,
if(regexp_full_match(discount_amount, $number_pattern), try_cast(discount_amount AS DOUBLE), 0) AS discount_amount,
upper(status) AS status
