WITH judged AS ($judged_orders), members AS (
    SELECT if(fixed & 1 > 0, _source_system, NULL) AS _source_system, if(fixed & 2 > 0, product_id, NULL) AS product_id,
           if(fixed & 4 > 0, ingestion_date, NULL) AS ingestion_date, reason_codes
    FROM (SELECT *, unnest(range(1, 7)) AS fixed FROM judged) AS candidate
    WHERE fixed & 2 = 0 OR candidate.product_id IS NOT NULL
), slices AS (
    SELECT *, count(*) AS failure_count
    FROM (
        SELECT unnest(reason_codes) AS reason_code, _source_system, product_id, ingestion_date,
               count(*) OVER (PARTITION BY _source_system, product_id, ingestion_date) AS slice_rows
        FROM members
    )
    GROUP BY ALL
), overall AS (
    SELECT reason_code, count(*) AS all_failures, (SELECT count(*) FROM judged) AS all_rows
    FROM (SELECT unnest(reason_codes) AS reason_code FROM judged) GROUP BY reason_code
)
SELECT slices.*, failure_count / slice_rows / (all_failures / all_rows) AS lift
FROM slices JOIN overall USING (reason_code)
WHERE failure_count >= 5 AND failure_count::HUGEINT * all_rows >= 3 * slice_rows::HUGEINT * all_failures
