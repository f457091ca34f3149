WITH events AS (
    SELECT order_id, status, order_ts,
           row_number() OVER (PARTITION BY order_id ORDER BY order_ts, _ingestion_ts, status) AS position
    FROM ($quality_gate)
    WHERE status IS NOT NULL AND list_has_all(['DUPLICATE_ORDER_ID'], reason_codes)
), versions AS (
    SELECT order_id, status, min(position) AS position, min(order_ts) AS valid_from, count(*) AS event_count
    FROM (SELECT *, position - row_number() OVER (PARTITION BY order_id, status ORDER BY position) AS run FROM events)
    GROUP BY order_id, status, run
)
SELECT order_id, row_number() OVER history AS version_no, status, valid_from,
       lead(valid_from) OVER history AS valid_to, event_count
FROM versions
WINDOW history AS (PARTITION BY order_id ORDER BY position)
