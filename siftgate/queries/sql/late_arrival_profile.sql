WITH lags AS (
    SELECT _source_system, floor((epoch_us(_ingestion_ts) - epoch_us(order_ts)) / 1e6)::BIGINT AS lag
    FROM ($typed_orders)
), producers AS (
    SELECT _source_system, count(*) - count(lag) AS untimed_rows, count(*) FILTER (lag < 0) AS future_rows,
           count(*) FILTER (lag BETWEEN 0 AND 172800) AS prompt_rows, count(*) FILTER (lag > 172800) AS late_rows,
           list(lag ORDER BY lag) FILTER (lag >= 0) AS ranked
    FROM lags GROUP BY _source_system
)
SELECT * EXCLUDE (ranked), ranked[(len(ranked) * 50 + 99) // 100] AS p50_lag_seconds,
       ranked[(len(ranked) * 95 + 99) // 100] AS p95_lag_seconds,
       ranked[(len(ranked) * 99 + 99) // 100] AS p99_lag_seconds
FROM producers
