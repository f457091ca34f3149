-- One row per row_no of the relation numbered and usable rule of the relation rules that fires on it.
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, value) AS copies
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM numbered)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT cell.row_no, rule_id, reason_code, severity
FROM rules
JOIN cells AS cell ON usable AND cell.column_name = rules.column_name
LEFT JOIN cells AS other ON other.row_no = cell.row_no AND other.column_name = other_column
WHERE CASE rule_kind
    WHEN 'NOT_NULL' THEN cell.value IS NULL
    WHEN 'MIN' THEN cell.value::DOUBLE < bound
    WHEN 'MAX' THEN cell.value::DOUBLE > bound
    WHEN 'ONE_OF' THEN NOT list_contains(allowed, cell.value)
    WHEN 'NOT_BEFORE' THEN cell.value::TIMESTAMPTZ < other.value::TIMESTAMPTZ
    WHEN 'UNIQUE' THEN cell.copies > 1
END
