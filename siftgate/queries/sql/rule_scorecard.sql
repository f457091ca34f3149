WITH judged AS ($quality_gate), rules AS (
    SELECT unnest(range(1, 13))::INT AS rule_no,
           unnest(['NULL_ORDER_ID', 'NULL_CUSTOMER_ID', 'NULL_OR_INVALID_ORDER_TS', 'NULL_REGION', 'NULL_PRODUCT_ID',
                   'NULL_QUANTITY', 'NULL_UNIT_PRICE', 'INVALID_QUANTITY', 'INVALID_UNIT_PRICE', 'INVALID_DISCOUNT',
                   'INVALID_STATUS', 'DUPLICATE_ORDER_ID']) AS reason_code,
           (SELECT count(*) FROM judged) AS records_checked
)
SELECT rule_no, reason_code, records_checked, count(reason_codes) AS failure_count,
       count(*) FILTER (len(reason_codes) = 1) AS sole_reason_rows,
       round(sum(if(len(reason_codes) = 1 AND isfinite(order_amount), order_amount, 0)), 2) AS sole_reason_revenue,
       max(_ingestion_ts) AS last_fired_at, (records_checked - failure_count) / records_checked AS pass_rate
FROM rules LEFT JOIN (SELECT *, unnest(reason_codes) AS reason_code FROM judged) USING (reason_code)
WHERE records_checked > 0
GROUP BY rule_no, reason_code, records_checked
