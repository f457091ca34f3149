-- Expression: the text in quantity as a 32-bit integer.
CASE WHEN regexp_full_match(quantity, '\s*[+-]?\d+\s*') THEN try_cast(quantity AS INTEGER) END
