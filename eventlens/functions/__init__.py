"""Column-level helpers: bag lookups, session keys, periods and exact percentages."""

from eventlens.functions.columns import (
    ANOMALY, BASELINE, FUNNEL_STEPS, bag_key_count, bag_value, flexible_event_date,
    hundredths_change, micros_to_timestamp, parse_event_date, pct_hundredths, period_label,
    ratio, rounded_pct, session_id, session_key, source_medium, step_flag,
)
