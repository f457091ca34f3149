WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM taxi_trips
), rules AS (
    SELECT *, MAP {'trip_id': 'number', 'pickup_ts': 'time', 'dropoff_ts': 'time', 'pickup_zone': 'text',
                   'dropoff_zone': 'text', 'passenger_count': 'number', 'trip_distance': 'number',
                   'payment_type': 'text', 'fare_amount': 'number', 'tip_amount': 'number',
                   'total_amount': 'number'} AS column_types,
           $rule_is_usable AS usable
    FROM quality_rules WHERE dataset = 'taxi_trips'
), codes AS (
    SELECT row_no, list(reason_code ORDER BY rule_id) FILTER (severity = 'FAIL') AS reasons,
           list(reason_code ORDER BY rule_id) FILTER (severity = 'WARN') AS warnings
    FROM ($rule_firings) GROUP BY row_no
)
SELECT numbered.*, coalesce(reasons, []) AS reason_codes, coalesce(warnings, []) AS warning_codes,
       if(reasons IS NULL, 'PASS', 'FAIL') AS quality_status
FROM numbered LEFT JOIN codes USING (row_no)
