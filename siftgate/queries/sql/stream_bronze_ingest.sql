-- A stream ends with the same table as the batch job.
$bronze_ingest
