SELECT *, 'run-1' AS run_id FROM ($judged_feed) WHERE quality_status = 'FAIL'
