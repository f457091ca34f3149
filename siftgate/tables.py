"""Warehouse table names."""

BRONZE = "bronze_orders"
SILVER = "silver_orders"
APPROVED = "silver_orders_valid"
QUARANTINE = "quarantine_orders"
SCHEMA_CHECKS = "schema_quality_checks"
METRICS = "quality_metrics_summary"
GOLD_DAILY = "gold_daily_order_volume"
GOLD_REGION = "gold_revenue_by_region"

# Paths of the eight layer tables, relative to the warehouse root.
LAYER_FOLDERS = {
    BRONZE: "bronze/orders",
    SILVER: "silver/orders",
    APPROVED: "silver/orders_valid",
    QUARANTINE: "quarantine/orders",
    SCHEMA_CHECKS: "quality/schema_checks",
    METRICS: "quality/metrics_summary",
    GOLD_DAILY: "gold/daily_order_volume",
    GOLD_REGION: "gold/revenue_by_region",
}

METRICS_HISTORY = "quality_metrics_history"

# Correction tables.
RECALLED_FILES = "recalled_files"
FIELD_MAPPING = "field_mapping"
REJECTED_LINES = "rejected_order_lines"
REPAIRED_ORDERS = "repaired_orders"
WINNING_FIXES = "winning_order_fixes"
REJECTED_FIXES = "quarantine_order_fixes"
QUARANTINE_OUTCOMES = "quarantine_outcomes"

# Tables for other data sources.
BRONZE_INVOICES = "bronze_invoices"
APPROVED_TRIPS = "silver_trips_valid"
QUARANTINE_TRIPS = "quarantine_trips"
UNUSABLE_RULES = "unusable_rules"
GOLD_TRIPS = "gold_daily_trip_volume"

# Streaming tables.
ACCEPTED_EVENTS = "accepted_order_events"
QUARANTINE_EVENTS = "quarantine_order_events"
DISTINCT_EVENTS = "distinct_order_events"
QUALITY_WINDOWS = "quality_windows"
QUALITY_INCIDENTS = "quality_incidents"
DRIFT_ALERTS = "schema_drift_alerts"
SEEN_FAILURES = "seen_failures"
SEEN_FIXES = "seen_fixes"
FIX_MATCHES = "fix_matches"
UNANSWERED_FAILURES = "unanswered_failures"
