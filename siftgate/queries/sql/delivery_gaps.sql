WITH days AS (
    SELECT _source_system, ingestion_date AS day, count(*) AS delivered FROM ($typed_orders) GROUP BY ALL
)
SELECT _source_system, day + 1 AS gap_start,
       coalesce(lead(day) OVER deliveries - 1, max(day) OVER ()) AS gap_end,
       (gap_end - gap_start + 1)::INT AS missing_days, lead(delivered) OVER deliveries AS rows_on_return
FROM days
WINDOW deliveries AS (PARTITION BY _source_system ORDER BY day)
QUALIFY missing_days > 0
