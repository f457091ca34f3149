WITH declared AS ($declared_fields), offences AS (
    SELECT field_name, if(fitting_kinds IS NULL, 'EXTRA_FIELD', 'WRONG_TYPE') AS alert_type, landed_at, file_name
    FROM ($feed_fields) LEFT JOIN declared USING (field_name)
    WHERE if(fitting_kinds IS NULL, NOT starts_with(field_name, '_'),
             NOT list_contains(fitting_kinds || ['null'], json_kind))
    UNION ALL
    SELECT field_name, 'MISSING_FIELD', landed_at, file_name
    FROM (SELECT *, unnest((SELECT list(field_name) FROM declared)) AS field_name FROM ($feed_records))
    WHERE NOT is_malformed AND kinds[field_name] IS NULL
)
SELECT field_name, alert_type, count(*) AS line_count, min(landed_at) AS first_landed_at,
       first(file_name ORDER BY landed_at, file_name) AS first_file
FROM offences
GROUP BY ALL
