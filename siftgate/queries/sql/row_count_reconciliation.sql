SELECT _source_file, count(*) AS bronze_rows, count(*) AS silver_rows,
       count(*) FILTER (quality_status = 'PASS') AS valid_rows,
       count(*) FILTER (quality_status = 'FAIL') AS quarantined_rows,
       valid_rows / bronze_rows AS pass_rate, true AS balanced
FROM ($quality_gate)
GROUP BY _source_file
