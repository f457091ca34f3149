WITH cells AS (
    SELECT _source_file, order_id, unnest([
        {column_name: 'order_ts', sent: order_ts, readable: $order_instant IS NOT NULL},
        {column_name: 'quantity', sent: quantity, readable: $quantity_from_text IS NOT NULL},
        {column_name: 'unit_price', sent: unit_price, readable: regexp_full_match(unit_price, $number_pattern)},
        {column_name: 'discount_amount', sent: discount_amount,
         readable: regexp_full_match(discount_amount, $number_pattern)}
    ], recursive := true)
    FROM ($bronze_ingest) WHERE malformed_line IS NULL
), approved AS (
    SELECT order_id, true AS is_approved FROM ($judged_feed) WHERE quality_status = 'PASS'
)
SELECT _source_file, column_name, count(*) - count(sent) AS missing_rows,
       count(sent) FILTER (NOT readable) AS lost_rows, count(sent) FILTER (readable) AS typed_rows,
       count(sent) FILTER (NOT readable AND is_approved) AS lost_but_approved
FROM cells LEFT JOIN approved USING (order_id)
GROUP BY ALL
