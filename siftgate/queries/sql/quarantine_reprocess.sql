SELECT order_id, held_rows,
       CASE WHEN fix_id IS NULL THEN 'NO_FIX' WHEN fix_kind = 'DELETE' THEN 'WITHDRAWN'
            WHEN quality_status = 'PASS' THEN 'RELEASED' ELSE 'STILL_FAILING' END AS outcome,
       fix_id, if(fix_kind = 'REPLACE', reason_codes, NULL) AS reason_codes,
       if(fix_kind = 'REPLACE', order_amount, NULL) AS order_amount
FROM (SELECT order_id, count(*) AS held_rows FROM ($quarantine_orders) GROUP BY order_id)
LEFT JOIN ($winning_fixes) USING (order_id)
