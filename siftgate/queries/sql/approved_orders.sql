SELECT * FROM ($judged_orders) WHERE quality_status = 'PASS'
