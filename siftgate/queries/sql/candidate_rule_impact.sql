WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ($quality_gate)), rules AS ($order_rules)
SELECT rule_id, reason_code, usable, count(row_no) AS fired_rows,
       count(*) FILTER (quality_status = 'PASS') AS approved_rows_hit,
       round(sum(if(quality_status = 'PASS' AND isfinite(order_amount), order_amount, 0)), 2) AS revenue_hit
FROM rules LEFT JOIN ($rule_firings) USING (rule_id, reason_code) LEFT JOIN numbered USING (row_no)
GROUP BY ALL
