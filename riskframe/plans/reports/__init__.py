"""Exploration and profiling reports for the payment tables."""

from riskframe.plans.reports.activity import account_history, activity_by_hour
from riskframe.plans.reports.explore import (
    enrich_transfers,
    preview_tables,
    query_tables,
    sql_corridor_report,
    star_join_check,
    transfer_lookup,
)
from riskframe.plans.reports.leaders import (
    ip_mismatch_report,
    top_failed_logins,
    top_velocity,
)
from riskframe.plans.reports.sketches import (
    approx_active_senders,
    approx_amount_quantiles,
    approx_column_cardinality,
    approx_heavy_hitters,
)

__all__ = [
    "account_history",
    "activity_by_hour",
    "approx_active_senders",
    "approx_amount_quantiles",
    "approx_column_cardinality",
    "approx_heavy_hitters",
    "enrich_transfers",
    "ip_mismatch_report",
    "preview_tables",
    "query_tables",
    "sql_corridor_report",
    "star_join_check",
    "top_failed_logins",
    "top_velocity",
    "transfer_lookup",
]
