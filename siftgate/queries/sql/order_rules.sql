-- The configured rules for the gated orders, each marked as usable or not.
SELECT *, MAP {'order_id': 'text', 'customer_id': 'text', 'order_ts': 'time', 'region': 'text',
               'product_id': 'text', 'quantity': 'number', 'unit_price': 'number', 'discount_amount': 'number',
               'status': 'text', '_source_file': 'text', '_ingestion_ts': 'time', 'is_duplicate_order_id': 'other',
               'reason_codes': 'other', 'quality_status': 'text', 'order_amount': 'number'} AS column_types,
       $rule_is_usable AS usable
FROM quality_rules WHERE dataset = 'raw_orders'
