WITH cases AS (
    SELECT opened, min(sent_at) AS closed
    FROM (
        SELECT order_id, min(_ingestion_ts) AS opened
        FROM ($quarantine_orders) WHERE trim(order_id, ' ') <> '' GROUP BY order_id
    ) AS held
    LEFT JOIN ($usable_fixes) AS fix ON fix.order_id = held.order_id AND sent_at >= opened
    GROUP BY held.order_id, opened
), events AS (
    SELECT opened AS instant, 1 AS step, NULL AS hours FROM cases
    UNION ALL
    SELECT closed, -1, (epoch_us(closed) - epoch_us(opened)) / 3600e6 FROM cases WHERE closed IS NOT NULL
)
SELECT (instant AT TIME ZONE 'UTC')::DATE AS backlog_date, count(*) FILTER (step = 1) AS opened_cases,
       count(*) FILTER (step = -1) AS closed_cases, (sum(sum(step)) OVER (ORDER BY backlog_date))::BIGINT AS open_cases,
       avg(hours) AS mean_hours_to_close
FROM events
GROUP BY backlog_date
