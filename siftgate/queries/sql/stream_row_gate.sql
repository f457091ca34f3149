SELECT * EXCLUDE (_source_system, ingestion_date, is_duplicate_order_id) FROM ($row_judged_orders)
