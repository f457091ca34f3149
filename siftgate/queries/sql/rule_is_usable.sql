-- Expression: whether a rule applies to a table whose columns are listed in the map column_types.
severity IN ('FAIL', 'WARN') AND coalesce(CASE
    WHEN rule_kind IN ('NOT_NULL', 'UNIQUE') THEN column_types[column_name] IS NOT NULL
    WHEN rule_kind IN ('MIN', 'MAX') THEN column_types[column_name] = 'number' AND bound IS NOT NULL
    WHEN rule_kind = 'ONE_OF' THEN column_types[column_name] = 'text' AND allowed IS NOT NULL
    WHEN rule_kind = 'NOT_BEFORE' THEN column_types[column_name] = 'time' AND column_types[other_column] = 'time'
END, false)
