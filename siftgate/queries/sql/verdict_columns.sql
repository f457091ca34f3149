-- Columns: what the gate adds to a typed order that has is_duplicate_order_id.
list_filter([
    CASE WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'NULL_ORDER_ID' END,
    CASE WHEN customer_id IS NULL THEN 'NULL_CUSTOMER_ID' END,
    CASE WHEN order_ts IS NULL THEN 'NULL_OR_INVALID_ORDER_TS' END,
    CASE WHEN region IS NULL THEN 'NULL_REGION' END,
    CASE WHEN product_id IS NULL THEN 'NULL_PRODUCT_ID' END,
    CASE WHEN quantity IS NULL THEN 'NULL_QUANTITY' END,
    CASE WHEN unit_price IS NULL THEN 'NULL_UNIT_PRICE' END,
    CASE WHEN quantity <= 0 THEN 'INVALID_QUANTITY' END,
    CASE WHEN unit_price < 0 THEN 'INVALID_UNIT_PRICE' END,
    CASE WHEN discount_amount < 0 THEN 'INVALID_DISCOUNT' END,
    CASE WHEN status NOT IN ('CREATED', 'PAID', 'SHIPPED', 'CANCELLED', 'RETURNED') THEN 'INVALID_STATUS' END,
    CASE WHEN is_duplicate_order_id THEN 'DUPLICATE_ORDER_ID' END
], lambda code: code IS NOT NULL) AS reason_codes,
if(len(reason_codes) = 0, 'PASS', 'FAIL') AS quality_status,
-- Going through text rounds the double's shortest decimal form, so that 1.005 becomes 1.01.
coalesce(
    round(try_cast((quantity * unit_price - discount_amount)::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE,
    quantity * unit_price - discount_amount
) AS order_amount
