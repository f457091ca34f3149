WITH judged AS ($judged_feed), schema_results AS ($feed_schema_results)
$metric_rows
