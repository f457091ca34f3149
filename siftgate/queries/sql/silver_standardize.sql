SELECT * EXCLUDE (_source_system, ingestion_date), $duplicate_flag FROM ($typed_orders)
