"""Rule-based alerts on transfers and logins."""

from riskframe.plans.alerts.logins import (
    credential_stuffing_addresses,
    login_country_hops,
)
from riskframe.plans.alerts.scoring import daily_rule_alert_queue, signal_lift
from riskframe.plans.alerts.transfers import (
    account_takeover_alerts,
    card_testing_bursts,
    mule_recipients,
    structuring_alerts,
)

__all__ = [
    "account_takeover_alerts",
    "card_testing_bursts",
    "credential_stuffing_addresses",
    "daily_rule_alert_queue",
    "login_country_hops",
    "mule_recipients",
    "signal_lift",
    "structuring_alerts",
]
