SELECT order_id, count(*) AS copies,
       count(DISTINCT (customer_id, order_ts, region, product_id, quantity, unit_price, discount_amount, status))
           AS variants,
       count(DISTINCT _source_file) AS file_count, min(_ingestion_ts) AS first_ingested_at,
       max(_ingestion_ts) AS last_ingested_at,
       CASE WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'MISSING_ID' WHEN variants = 1 THEN 'REPLAY'
            ELSE 'CONFLICT' END AS duplicate_kind
FROM ($typed_orders)
GROUP BY order_id
HAVING count(*) > 1
