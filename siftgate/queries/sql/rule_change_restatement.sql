WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ($quality_gate)), rules AS ($order_rules),
firings AS (SELECT row_no, bool_or(severity = 'FAIL') AS fails FROM ($rule_firings) GROUP BY ALL)
SELECT region, count(*) AS old_order_count, round(sum(order_amount), 2) AS old_gross_revenue,
       count(*) FILTER (fails) AS demoted_orders, count(*) FILTER (NOT fails) AS warned_orders,
       count(*) FILTER (fails IS NOT TRUE) AS order_count, sum(if(fails, 0, quantity))::BIGINT AS units_sold,
       round(sum(if(fails, 0, order_amount)), 2) AS gross_revenue
FROM numbered LEFT JOIN firings USING (row_no)
WHERE quality_status = 'PASS'
GROUP BY region
