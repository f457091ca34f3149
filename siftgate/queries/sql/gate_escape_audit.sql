SELECT order_id, _source_file, order_amount, list_filter([
    CASE WHEN status IS NULL THEN 'MISSING_STATUS' END,
    CASE WHEN trim(customer_id, ' ') = '' THEN 'BLANK_CUSTOMER_ID' END,
    CASE WHEN trim(region, ' ') = '' THEN 'BLANK_REGION' END,
    CASE WHEN trim(product_id, ' ') = '' THEN 'BLANK_PRODUCT_ID' END,
    CASE WHEN order_amount < 0 THEN 'NEGATIVE_AMOUNT' END,
    CASE WHEN NOT isfinite(order_amount) THEN 'NON_FINITE_AMOUNT' END,
    CASE WHEN order_ts > _ingestion_ts THEN 'FUTURE_ORDER_TS' END,
    CASE WHEN alike > 1 THEN 'LOOKALIKE_ORDER_ID' END
], lambda finding: finding IS NOT NULL) AS findings
FROM (SELECT *, count(*) OVER (PARTITION BY upper(trim(order_id, ' '))) AS alike FROM ($quality_gate))
WHERE quality_status = 'PASS' AND len(findings) > 0
