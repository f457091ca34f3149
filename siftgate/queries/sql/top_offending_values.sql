WITH typed AS (
    SELECT $typed_columns, $duplicate_flag, _source_system,
           MAP {'NULL_ORDER_ID': order_id, 'DUPLICATE_ORDER_ID': order_id, 'NULL_OR_INVALID_ORDER_TS': order_ts,
                'NULL_QUANTITY': quantity::VARCHAR, 'INVALID_QUANTITY': quantity::VARCHAR,
                'INVALID_STATUS': status} AS sent
    FROM raw_orders
), counts AS (
    SELECT _source_system, reason_code, sent[reason_code] AS raw_value, count(*) AS row_count
    FROM (SELECT *, unnest(reason_codes) AS reason_code FROM (SELECT *, $verdict_columns FROM typed))
    WHERE map_contains(sent, reason_code)
    GROUP BY ALL
)
SELECT _source_system, reason_code,
       row_number() OVER (PARTITION BY _source_system, reason_code ORDER BY row_count DESC, raw_value NULLS FIRST)::INT
           AS value_rank,
       raw_value, row_count
FROM counts
QUALIFY value_rank <= 5
