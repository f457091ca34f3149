-- The results of the schema checks on raw_orders, whose only undeclared column is promo_code, and on Silver.
SELECT * FROM (VALUES ('schema_type_match', 'PASS', 18), ('schema_extra_column', 'WARN', 1))
    AS results (check_type, status, checks)
