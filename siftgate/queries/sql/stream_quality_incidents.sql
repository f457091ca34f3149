WITH bad_days AS (
    SELECT *, count(*) AS failures
    FROM (
        SELECT _source_system, ingestion_date, unnest(reason_codes) AS reason_code,
               count(*) OVER (PARTITION BY _source_system, ingestion_date) AS checked
        FROM ($row_judged_orders)
    )
    GROUP BY ALL
    HAVING failures >= 2 AND 5 * failures >= checked
)
SELECT _source_system, reason_code, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date,
       sum(checked)::BIGINT AS records_checked, sum(failures)::BIGINT AS failure_count
FROM (SELECT *, rank() OVER (PARTITION BY _source_system, reason_code ORDER BY ingestion_date) AS n FROM bad_days)
GROUP BY _source_system, reason_code, ingestion_date - n::INT
