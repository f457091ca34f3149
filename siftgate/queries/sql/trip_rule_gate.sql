SELECT trip_id, pickup_ts, total_amount, reason_codes, warning_codes, quality_status FROM ($judged_trips)
