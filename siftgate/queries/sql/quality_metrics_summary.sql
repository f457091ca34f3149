WITH judged AS ($quality_gate), schema_results AS ($raw_schema_results)
$metric_rows
