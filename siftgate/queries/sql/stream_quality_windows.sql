WITH memberships AS (
    SELECT _source_system, quality_status,
           floor(epoch(coalesce(order_ts, _ingestion_ts)) / 21600) - unnest([0, 1, 2, 3]) AS quarter_day
    FROM ($row_judged_orders)
)
SELECT _source_system, to_timestamp(quarter_day * 21600) AS window_start, count(*) AS records_checked,
       count(*) FILTER (quality_status = 'FAIL') AS failure_count,
       (records_checked - failure_count) / records_checked AS pass_rate
FROM memberships
GROUP BY _source_system, quarter_day
