SELECT field_name, json_kind, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       field_name IN (SELECT field_name FROM ($declared_fields)) AS declared
FROM ($feed_fields)
GROUP BY field_name, json_kind
