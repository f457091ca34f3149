SELECT (pickup_ts AT TIME ZONE 'UTC')::DATE AS trip_date, pickup_zone, count(*) AS records_checked,
       count(*) FILTER (quality_status = 'PASS') AS trip_count,
       count(*) FILTER (quality_status = 'PASS' AND len(warning_codes) > 0) AS warned_trips,
       trip_count / records_checked AS pass_rate,
       coalesce(round(sum(total_amount) FILTER (quality_status = 'PASS'), 2), 0) AS gross_revenue
FROM ($judged_trips)
GROUP BY trip_date, pickup_zone
