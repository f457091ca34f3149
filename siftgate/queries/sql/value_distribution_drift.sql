WITH counts AS (
    SELECT *, count(*) AS n
    FROM (
        SELECT date_trunc('month', ingestion_date)::DATE AS month,
               unnest(['region', 'status', 'product_id']) AS column_name, unnest([region, status, product_id]) AS value
        FROM ($typed_orders)
    )
    GROUP BY ALL
), paired AS (
    SELECT coalesce(a.column_name, b.column_name) AS column_name,
           coalesce(a.month, (b.month + INTERVAL 1 MONTH)::DATE) AS batch_month,
           coalesce(a.n, 0) AS this_month, coalesce(b.n, 0) AS last_month
    FROM counts a
    FULL JOIN counts b
      ON a.column_name = b.column_name AND a.value IS NOT DISTINCT FROM b.value AND a.month = b.month + INTERVAL 1 MONTH
), shares AS (
    SELECT *, (this_month + 0.5) / (sum(this_month) OVER months + 0.5 * count(*) OVER months) AS p,
              (last_month + 0.5) / (sum(last_month) OVER months + 0.5 * count(*) OVER months) AS q
    FROM paired
    WINDOW months AS (PARTITION BY column_name, batch_month)
    QUALIFY sum(this_month) OVER months > 0 AND sum(last_month) OVER months > 0
)
SELECT column_name, batch_month, count(*) AS value_count, count(*) FILTER (last_month = 0) AS new_values,
       count(*) FILTER (this_month = 0) AS lost_values, sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY ALL
