-- The metrics of the relations judged and schema_results, as those of run-1.
SELECT 'run-1' AS run_id, check_type, status, (SELECT count(*) FROM judged) AS records_checked,
       failure_count::BIGINT AS failure_count,
       coalesce(own_rate, (SELECT avg((quality_status = 'PASS')::INT) FROM judged), 1) AS pass_rate, details
FROM (
    SELECT 'row_quality' AS check_type, if(count(*) = 0, 'PASS', 'FAIL') AS status, count(*) AS failure_count,
           NULL AS own_rate, 'Record-level gates before Gold' AS details
    FROM judged WHERE quality_status = 'FAIL'
    UNION ALL
    SELECT code, 'FAIL', count(*), NULL, 'Failure count by reason code'
    FROM (SELECT unnest(reason_codes) AS code FROM judged) GROUP BY code
    UNION ALL
    SELECT check_type, status, sum(checks), (status = 'PASS')::INT, 'Schema contract checks'
    FROM schema_results GROUP BY check_type, status
)
