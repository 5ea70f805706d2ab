"""Fraud models: training, scoring, backtests and the alert queue."""

from riskframe.plans.models.anomalies import transfer_anomaly_scores
from riskframe.plans.models.backtests import (
    fraud_model_comparison,
    fraud_threshold_curve,
    fraud_walk_forward,
)
from riskframe.plans.models.daily import score_daily_deliveries
from riskframe.plans.models.monitoring import feature_drift, verdict_delays
from riskframe.plans.models.queue import (
    fraud_model_scores,
    model_alert_reasons,
    raw_data_to_alert_queue,
)

__all__ = [
    "feature_drift",
    "fraud_model_comparison",
    "fraud_model_scores",
    "fraud_threshold_curve",
    "fraud_walk_forward",
    "model_alert_reasons",
    "raw_data_to_alert_queue",
    "score_daily_deliveries",
    "transfer_anomaly_scores",
    "verdict_delays",
]
