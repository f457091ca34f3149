SELECT *, $verdict_columns
FROM (
    SELECT $typed_columns, false AS is_duplicate_order_id, fix_id, fix_kind
    FROM ($usable_fixes)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, fix_id DESC) = 1
)
