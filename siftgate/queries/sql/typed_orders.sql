SELECT $typed_columns, _source_file, _ingestion_ts, _source_system,
       (_ingestion_ts AT TIME ZONE 'UTC')::DATE AS ingestion_date
FROM raw_orders
