SELECT order_id, customer_id, order_ts, region, product_id, quantity, unit_price, discount_amount, status,
       _ingestion_ts, order_amount, count(*) OVER (PARTITION BY order_id) AS candidate_rows
FROM ($quality_gate)
WHERE reason_codes = ['DUPLICATE_ORDER_ID']
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_ts DESC, _ingestion_ts DESC, customer_id DESC, region DESC, product_id DESC, quantity DESC,
             unit_price DESC, discount_amount DESC, status DESC NULLS LAST
) = 1
