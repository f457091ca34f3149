SELECT metric_date, check_type, status, failure_count, pass_rate,
       row_number() OVER (ORDER BY metric_date DESC, check_type, status) AS report_row
FROM ($metrics_history_append)
