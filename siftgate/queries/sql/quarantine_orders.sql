SELECT *, 'run-1' AS run_id FROM ($quality_gate) WHERE quality_status = 'FAIL'
