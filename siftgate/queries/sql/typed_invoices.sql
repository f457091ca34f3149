SELECT invoice_no || '/' || stock_code AS order_id, customer_no AS customer_id,
       CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') AT TIME ZONE 'UTC' END AS order_ts,
       upper(country) AS region, stock_code AS product_id, $quantity_from_text AS quantity,
       if(regexp_full_match(unit_price, $number_pattern), try_cast(unit_price AS DOUBLE), NULL) AS unit_price,
       0::DOUBLE AS discount_amount, NULL::VARCHAR AS status, _source_file
FROM ($invoice_csv_ingest)
