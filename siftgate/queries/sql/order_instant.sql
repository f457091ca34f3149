-- Expression: the text in order_ts as an instant.
CASE WHEN regexp_full_match(order_ts,
    '\s*\d{4}(-\d\d(-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?)?)?\s*')
    AND NOT regexp_matches(order_ts, '^\s*0000')
THEN try_cast(
    order_ts.regexp_replace('^\s+|\s+$', '', 'g')
        .regexp_replace('^(\d{4})$', '\1-01')
        .regexp_replace('^(.{7})$', '\1-01')
        .regexp_replace('^(.{10})$', '\1T00:00')
        .regexp_replace('^(.{16})($|[Z+-])', '\1:00\2')
        .regexp_replace('^(.{19}[.\d]*)$', '\1Z')
    AS TIMESTAMPTZ) END
