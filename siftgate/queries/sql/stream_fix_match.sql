SELECT failure.order_id, _ingestion_ts, reason_codes, fix_id, fix_kind, sent_at
FROM ($row_judged_orders) AS failure
LEFT JOIN ($usable_fixes) AS fix
  ON fix.order_id = failure.order_id AND sent_at BETWEEN _ingestion_ts AND _ingestion_ts + INTERVAL 168 HOUR
WHERE quality_status = 'FAIL'
