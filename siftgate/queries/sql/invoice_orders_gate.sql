SELECT * EXCLUDE (is_duplicate_order_id), $verdict_columns
FROM (SELECT *, $duplicate_flag FROM ($typed_invoices))
