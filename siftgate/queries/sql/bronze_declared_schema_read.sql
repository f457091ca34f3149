SELECT texts['order_id'] AS order_id, texts['customer_id'] AS customer_id, texts['order_ts'] AS order_ts,
       texts['region'] AS region, texts['product_id'] AS product_id,
       if(kinds['quantity'] = 'integer', try_cast(texts['quantity'] AS BIGINT), NULL) AS quantity,
       if(kinds['unit_price'] IN ('integer', 'float'), texts['unit_price'], NULL)::DOUBLE AS unit_price,
       if(kinds['discount_amount'] IN ('integer', 'float'), texts['discount_amount'], NULL)::DOUBLE AS discount_amount,
       texts['status'] AS status,
       CASE WHEN is_malformed
              OR quantity IS NULL AND texts['quantity'] IS NOT NULL
              OR unit_price IS NULL AND texts['unit_price'] IS NOT NULL
              OR discount_amount IS NULL AND texts['discount_amount'] IS NOT NULL
            THEN line_text END AS rescued_line,
       file_name AS _source_file
FROM ($feed_records)
