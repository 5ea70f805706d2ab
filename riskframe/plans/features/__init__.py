"""Point-in-time fraud features and feature table maintenance."""

from riskframe.plans.features.single import (
    amount_vs_prior_average,
    context_flags,
    distinct_senders_to_date,
    failed_logins_before_transfer,
    last_login_asof,
    new_device_flag,
    recipient_age_and_volume,
    seconds_since_login,
    user_velocity,
)
from riskframe.plans.features.upkeep import (
    backfill_features,
    refresh_velocity_after_updates,
    user_profile_snapshot,
)
from riskframe.plans.features.view import fraud_feature_view

__all__ = [
    "amount_vs_prior_average",
    "backfill_features",
    "context_flags",
    "distinct_senders_to_date",
    "failed_logins_before_transfer",
    "fraud_feature_view",
    "last_login_asof",
    "new_device_flag",
    "recipient_age_and_volume",
    "refresh_velocity_after_updates",
    "seconds_since_login",
    "user_profile_snapshot",
    "user_velocity",
]
