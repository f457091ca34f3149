WITH history AS (
    SELECT * FROM ($metrics_history_append) WHERE details <> 'Schema contract checks'
), compared AS (
    SELECT today.metric_date, today.check_type, today.records_checked, today.failure_count,
           sum(if(earlier.check_type = today.check_type, earlier.failure_count, 0)) AS baseline_failures,
           sum(if(earlier.check_type = 'row_quality', earlier.records_checked, 0)) AS baseline_rows
    FROM history today
    JOIN history earlier ON earlier.metric_date BETWEEN today.metric_date - 7 AND today.metric_date - 1
    GROUP BY ALL
)
SELECT metric_date, check_type, records_checked, failure_count, failure_count / records_checked AS failure_share,
       baseline_failures / baseline_rows AS baseline_share
FROM compared
WHERE failure_count >= 5 AND failure_count * baseline_rows > 2 * baseline_failures * records_checked
