SELECT DISTINCT * FROM order_fixes WHERE fix_kind IN ('REPLACE', 'DELETE') AND trim(order_id, ' ') <> ''
