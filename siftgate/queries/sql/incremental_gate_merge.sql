WITH arrivals AS (
    SELECT order_id, quality_status, date_trunc('month', ingestion_date)::DATE AS month FROM ($row_judged_orders)
), ids_so_far AS (
    SELECT batch_month, count(*) AS copies, count(*) FILTER (month = batch_month) AS new_copies,
           count(*) = 1 AND bool_and(quality_status = 'PASS') AS is_approved,
           count(*) FILTER (month < batch_month) = 1
               AND bool_and(quality_status = 'PASS') FILTER (month < batch_month) AS was_approved
    FROM (SELECT DISTINCT month AS batch_month FROM arrivals) JOIN arrivals ON month <= batch_month
    GROUP BY batch_month, order_id
)
SELECT batch_month, sum(new_copies)::BIGINT AS batch_rows,
       count(*) FILTER (is_approved AND NOT was_approved) AS approved_added,
       count(*) FILTER (was_approved AND NOT is_approved) AS demoted_rows,
       count(*) FILTER (is_approved) AS valid_rows, (sum(copies) - valid_rows)::BIGINT AS quarantined_rows
FROM ids_so_far
GROUP BY batch_month
