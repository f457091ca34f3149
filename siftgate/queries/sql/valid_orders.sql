SELECT * EXCLUDE (is_duplicate_order_id, reason_codes, quality_status)
FROM ($quality_gate)
WHERE quality_status = 'PASS'
