WITH target AS ($valid_orders), winners AS ($winning_fixes)
SELECT * EXCLUDE (_source_file, _ingestion_ts), 'KEPT' AS change_kind, NULL AS fix_id
FROM target
WHERE order_id NOT IN (SELECT order_id FROM winners WHERE fix_kind = 'DELETE' OR quality_status = 'PASS')
UNION ALL BY NAME
SELECT * EXCLUDE (is_duplicate_order_id, fix_kind, reason_codes, quality_status),
       if(order_id IN (SELECT order_id FROM target), 'UPDATED', 'INSERTED') AS change_kind
FROM winners
WHERE fix_kind = 'REPLACE' AND quality_status = 'PASS'
