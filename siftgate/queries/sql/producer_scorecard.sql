WITH judged AS (
    SELECT *, date_trunc('week', ingestion_date)::DATE AS week_start FROM ($judged_orders)
), weeks AS (
    SELECT _source_system, week_start, count(*) AS records_checked,
           count(*) FILTER (quality_status = 'FAIL') AS failure_count, count(DISTINCT _source_file) AS file_count,
           (records_checked - failure_count) / records_checked AS pass_rate
    FROM judged GROUP BY _source_system, week_start
), top_reasons AS (
    SELECT _source_system, week_start, code AS top_reason
    FROM (SELECT *, unnest(reason_codes) AS code FROM judged)
    GROUP BY _source_system, week_start, code
    QUALIFY row_number() OVER (PARTITION BY _source_system, week_start ORDER BY count(*) DESC, code) = 1
)
SELECT *, rank() OVER (PARTITION BY week_start ORDER BY pass_rate DESC)::INT AS week_rank
FROM weeks LEFT JOIN top_reasons USING (_source_system, week_start)
