SELECT $feed_typed_columns, _source_file, $duplicate_flag FROM ($bronze_ingest)
