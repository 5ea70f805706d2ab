"""Jobs that detect known fraud patterns in transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, min_by, struct

from riskframe.functions.times import DAY, MINUTE, WEEK
from riskframe.functions.values import null_to_false
from riskframe.operators.measures import Count, FirstTime, Sum
from riskframe.operators.sessions import compute_membership_intervals, sessionize
from riskframe.operators.timeline import EventSource, History
from riskframe.plans.features import signals
from riskframe.schemas import LOGIN_EVENTS, RECIPIENTS, TRANSFERS, USERS
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import read_table

_RUNNING_COUNT = Count(inclusive=True)


def account_takeover_alerts(
    spark: SparkSession, data_dir: str, *, min_failures: int = 3
) -> DataFrame:
    """Flag transfers from a new device or foreign IP address after repeated failed logins in the prior hour."""
    failures_column = "failed_logins_prior_1h"
    transfers = read_table(spark, data_dir, TRANSFERS)
    history = signals.build_sender_history(
        transfers, [failures_column], read_table(spark, data_dir, LOGIN_EVENTS)
    )
    candidates = signals.with_new_device(
        history.attach().filter(col(failures_column) >= min_failures), transfers
    )
    return (
        signals.with_residence_mismatch(candidates, read_table(spark, data_dir, USERS))
        .select(
            "transaction_id",
            "user_id",
            failures_column,
            null_to_false("new_device").alias("new_device"),
            "ip_residence_mismatch",
        )
        .filter(col("new_device") | col("ip_residence_mismatch"))
    )


def card_testing_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    below: float = signals.TINY_AMOUNT,
    gap: int = 5 * MINUTE,
    min_transfers: int = 5,
) -> DataFrame:
    """Find bursts of low-value transfers by one sender, which indicate testing of stolen cards.

    Transfers are sessionized: more than ``gap`` seconds of inactivity ends a session. Larger transfers
    neither extend nor end one.
    """
    metrics = {
        "n_transfers": lit(1),
        "n_failed": signals.transfer_failed().cast("int"),
        "total_amount": col("send_amount"),
    }
    small_transfers = (
        read_table(spark, data_dir, TRANSFERS)
        .filter(signals.tiny_amount(below))
        .withColumns(metrics)
    )
    sessions = sessionize(
        small_transfers, "user_id", "created_epoch", gap, dict.fromkeys(metrics, F.sum)
    )
    return sessions.filter(col("n_transfers") >= min_transfers)


def structuring_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = signals.REPORTING_THRESHOLD,
    seconds: int = DAY,
    min_transfers: int = 3,
) -> DataFrame:
    """Flag senders who split a large sum into several transfers just under the reporting threshold.

    Near-threshold transfers are aggregated per sender over the trailing window ``[t - seconds, t]``.
    """
    candidates = read_table(spark, data_dir, TRANSFERS).filter(
        signals.near_reporting_threshold(threshold)
    )
    candidates = materialize(
        candidates.select(
            "transaction_id", "user_id", "recipient_id", "created_epoch", "send_amount"
        )
    )
    window_args = {"seconds": seconds, "inclusive": True}
    measures = {
        "n_near": Count(**window_args),
        "total_amount": Sum("send_amount", **window_args),
        "first_epoch": FirstTime(**window_args),
    }
    intervals = compute_membership_intervals(
        candidates, "user_id", "recipient_id", "created_epoch", seconds
    )
    recipient_sources = [
        EventSource(intervals, "enters", {"entered": _RUNNING_COUNT}),
        EventSource(intervals, "leaves", {"left": _RUNNING_COUNT}),
    ]
    n_recipients = (col("entered") - col("left")).alias("n_recipients")
    return (
        History(
            candidates,
            "user_id",
            "created_epoch",
            measures,
            recipient_sources,
            sized_by=[candidates],
        )
        .attach()
        .filter(col("n_near") >= min_transfers)
        .select(
            "transaction_id",
            "user_id",
            "n_near",
            "total_amount",
            n_recipients,
            "first_epoch",
        )
    )


def mule_recipients(
    spark: SparkSession, data_dir: str, *, seconds: int = WEEK, min_senders: int = 5
) -> DataFrame:
    """Find recipients with many distinct senders within ``seconds``, and report their account age at the peak."""
    transfers = read_table(spark, data_dir, TRANSFERS)
    intervals = materialize(
        compute_membership_intervals(
            transfers, "recipient_id", "user_id", "created_epoch", seconds
        )
    )
    totals = intervals.groupBy("recipient_id").agg(
        count_distinct("user_id").alias("total_senders")
    )

    # The distinct count only rises when a sender enters the window, so evaluate it only at interval starts.
    exit_source = EventSource(intervals, "leaves", {"left": _RUNNING_COUNT})
    running_counts = History(
        intervals, "recipient_id", "enters", {"entered": _RUNNING_COUNT}, [exit_source]
    ).attach()
    n_senders = col("entered") - col("left")
    earliest_peak = min_by("enters", struct(-n_senders, "enters"))
    peaks = (
        running_counts.filter(n_senders >= min_senders)
        .groupBy("recipient_id")
        .agg(F.max(n_senders).alias("peak_senders"), earliest_peak.alias("peak_epoch"))
        .join(totals, "recipient_id")
    )
    peaks_with_age = signals.with_recipient_age(
        peaks, read_table(spark, data_dir, RECIPIENTS), time="peak_epoch"
    )
    return peaks_with_age.withColumnRenamed(
        "recipient_age_seconds", "age_at_peak_seconds"
    )
