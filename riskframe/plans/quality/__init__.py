"""Data quality checks and diagnostics for the payment tables."""

from riskframe.plans.quality.findings import (
    daily_quality_trend,
    fx_rate_outliers,
    orphan_keys,
    time_order_violations,
    unexpected_categories,
)
from riskframe.plans.quality.quarantine import quarantine_bad_transfers
from riskframe.plans.quality.sections import (
    null_profile,
    orphan_counts,
    range_violations,
    status_consistency,
    table_row_counts,
    value_frequencies,
)
from riskframe.plans.quality.validation import validate_payment_tables

__all__ = [
    "daily_quality_trend",
    "fx_rate_outliers",
    "null_profile",
    "orphan_counts",
    "orphan_keys",
    "quarantine_bad_transfers",
    "range_violations",
    "status_consistency",
    "table_row_counts",
    "time_order_violations",
    "unexpected_categories",
    "validate_payment_tables",
    "value_frequencies",
]
