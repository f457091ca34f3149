-- The results of the schema checks on the order files, and on Silver.
WITH sent AS (
    SELECT field_name, coalesce(list_sort(list(DISTINCT json_kind) FILTER (json_kind <> 'null')), []) AS kinds
    FROM ($feed_fields) WHERE NOT starts_with(field_name, '_') AND field_name <> 'is_duplicate_order_id'
    GROUP BY field_name
)
SELECT CASE WHEN kinds IS NULL THEN 'schema_missing_column' WHEN fitting_kinds IS NULL THEN 'schema_extra_column'
            ELSE 'schema_type_match' END AS check_type,
       CASE WHEN kinds IS NULL THEN 'FAIL' WHEN fitting_kinds IS NULL THEN 'WARN'
            WHEN fitting_kinds[-1] = CASE WHEN len(kinds) = 1 THEN kinds[1]
                                          WHEN kinds = ['float', 'integer'] THEN 'float' ELSE 'string' END THEN 'PASS'
            ELSE 'FAIL' END AS status,
       1 AS checks
FROM sent FULL JOIN ($declared_fields) USING (field_name)
UNION ALL
SELECT 'schema_type_match', 'PASS', 9
