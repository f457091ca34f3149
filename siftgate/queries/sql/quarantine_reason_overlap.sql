WITH combinations AS (
    SELECT reason_codes, count(*) AS n FROM ($quarantine_orders) GROUP BY reason_codes
), pairs AS (
    SELECT code_a, code_b, sum(n)::BIGINT AS both_rows
    FROM (SELECT *, unnest(reason_codes) AS code_b FROM (SELECT *, unnest(reason_codes) AS code_a FROM combinations))
    WHERE code_a <= code_b
    GROUP BY ALL
)
SELECT *, (SELECT coalesce(sum(n), 0)::BIGINT FROM combinations WHERE list_has_all([code_a, code_b], reason_codes))
              AS released_rows
FROM pairs
