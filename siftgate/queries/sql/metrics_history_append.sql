WITH judged AS (
    SELECT ingestion_date AS metric_date, $verdict_columns
    FROM (
        SELECT *, count(*) OVER (PARTITION BY ingestion_date, order_id) > 1 AS is_duplicate_order_id
        FROM ($typed_orders)
    )
), runs AS (
    SELECT metric_date, count(*) AS records_checked, count(*) FILTER (quality_status = 'FAIL') AS failed
    FROM judged GROUP BY metric_date
), checks AS (
    SELECT metric_date, 'row_quality' AS check_type, if(failed = 0, 'PASS', 'FAIL') AS status,
           failed AS failure_count, NULL AS own_rate, 'Record-level gates before Gold' AS details
    FROM runs
    UNION ALL
    SELECT metric_date, code, 'FAIL', count(*), NULL, 'Failure count by reason code'
    FROM (SELECT metric_date, unnest(reason_codes) AS code FROM judged) GROUP BY metric_date, code
    UNION ALL
    SELECT unnest((SELECT list(metric_date) FROM runs)), check_type, status, checks, (status = 'PASS')::INT,
           'Schema contract checks'
    FROM ($raw_schema_results)
)
SELECT metric_date, strftime(metric_date, '%Y%m%d000000') AS run_id, check_type, status, records_checked,
       failure_count, coalesce(own_rate, (records_checked - failed) / records_checked) AS pass_rate, details
FROM checks JOIN runs USING (metric_date)
