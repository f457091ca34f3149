WITH declared AS ($declared_fields), pairs AS (
    SELECT file_name, kinds, unnest(map_keys(kinds)) AS sent_field, field_name AS declared_field, fitting_kinds
    FROM (SELECT *, unnest((SELECT list(declared) FROM declared), max_depth := 2) FROM ($feed_records))
), judged AS (
    SELECT *, kinds[declared_field] IS NULL AND list_contains(fitting_kinds, kinds[sent_field]) AS stands_in
    FROM pairs
    WHERE sent_field NOT IN (SELECT field_name FROM declared) AND kinds[sent_field] <> 'null'
)
SELECT declared_field, sent_field, count(*) AS value_lines, count(*) FILTER (stands_in) AS stand_in_lines,
       count(DISTINCT file_name) FILTER (stands_in) AS file_count, stand_in_lines / value_lines AS confidence
FROM judged
GROUP BY declared_field, sent_field
HAVING confidence >= 0.9
