"""Streaming alerts based on a one-hour lookback window per sender.

Late-arriving events change the results for transfers that were already processed, and a stream-stream join
would pair every failed login of a high-volume user with each of their transfers. Events are therefore
persisted, and each micro-batch recomputes only the affected senders and hours, reusing the batch feature code.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_union, col, collect_set, lit

from riskframe.functions.times import DAY, HOUR, WEEK, period_number
from riskframe.operators.changes import select_rows_for_recompute
from riskframe.operators.relational import project, union_by_name
from riskframe.plans.features.signals import login_failed, build_sender_history
from riskframe.schemas import LOGIN_EVENTS, TRANSFERS
from riskframe.sources.keyed import KeyedTable
from riskframe.sources.scratch import Staged, resolve_output_dir
from riskframe.sources.sinks import replace_partitions
from riskframe.sources.tables import create_empty_df, read_or_empty
from riskframe.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    build_foreach_batch_writer,
    read_stream,
    run,
)

_TIME = "created_epoch"
_LOOKBACK_SECONDS = HOUR


def stream_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_transfers: int = 5,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Alert on each transfer whose sender made at least ``min_transfers`` transfers in the preceding hour."""
    feature_names = ["txns_prior_1h", "amount_sent_prior_1h"]

    def compute_alerts(events_df: DataFrame) -> DataFrame:
        features_df = build_sender_history(events_df, feature_names).attach()
        alerts_df = features_df.filter(
            col("affected") & (col("txns_prior_1h") >= min_transfers)
        )
        return alerts_df.select("transaction_id", "user_id", _TIME, *feature_names)

    transfers_df = read_stream(spark, data_dir, TRANSFERS, pace).select(
        "user_id", _TIME, "transaction_id", "send_amount"
    )
    return _maintain_alert_table(
        transfers_df,
        compute_alerts,
        resolve_output_dir(spark, output_dir),
        "velocity_alerts",
        pace,
    )


def stream_failed_login_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Flag transfers made within an hour after a failed login, regardless of arrival order."""
    feature_names = ["failed_logins_prior_1h", "last_failure_epoch"]
    is_transfer = col("transaction_id").isNotNull()

    def compute_alerts(events_df: DataFrame) -> DataFrame:
        affected_df = events_df.filter(is_transfer & col("affected"))
        features_df = build_sender_history(
            affected_df,
            feature_names,
            events_df.withColumnRenamed(_TIME, "login_epoch"),
        ).attach()
        return features_df.filter(col("failed_logins_prior_1h") > 0).select(
            "transaction_id", "user_id", *feature_names
        )

    transfers_df = read_stream(spark, data_dir, TRANSFERS, pace).select(
        "user_id", _TIME, "transaction_id"
    )
    failed_logins_df = read_stream(spark, data_dir, LOGIN_EVENTS, pace).filter(
        login_failed()
    )
    failed_logins_df = project(
        failed_logins_df,
        {"user_id": "user_id", _TIME: "login_epoch", "login_success": "login_success"},
    )
    output_root = resolve_output_dir(spark, output_dir)
    return _maintain_alert_table(
        union_by_name([transfers_df, failed_logins_df]),
        compute_alerts,
        output_root,
        "failed_login_matches",
        pace,
    )


def _maintain_alert_table(
    events_df: DataFrame,
    compute_alerts: Callable[[DataFrame], DataFrame],
    output_root: str,
    table_name: str,
    pace: Pace,
) -> DataFrame:
    """Incrementally maintain an alert table. ``compute_alerts`` must only emit alerts for ``affected`` events.

    New events can only create or update alerts, so no deletes are needed.
    """
    spark = events_df.sparkSession
    all_affected = {"affected": lit(True)}
    schema = compute_alerts(
        create_empty_df(spark, events_df.schema).withColumns(all_affected)
    ).schema
    table = KeyedTable(
        spark, f"{output_root}/{table_name}", schema, ("transaction_id",)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = _append_and_read_history(
            spark, batch_df, batch_id, f"{output_root}/{table_name}_events"
        )
        if batch_id == 0:
            table.replace(
                compute_alerts(history_df.withColumns(all_affected)), batch_id
            )
            return
        new_events_df = history_df.filter(col("batch") == batch_id)
        with Staged(
            select_rows_for_recompute(
                history_df, new_events_df, "user_id", _TIME, _LOOKBACK_SECONDS
            )
        ) as staged:
            table.merge(compute_alerts(staged.frame), batch_id)

    run(
        spark,
        pace,
        build_foreach_batch_writer(
            events_df.dropna(subset=["user_id", _TIME]),
            process_batch,
            output_root,
            table_name,
        ),
    )
    return table.read()


def _append_and_read_history(
    spark: SparkSession, batch_df: DataFrame, batch_id: int, path: str
) -> DataFrame:
    """Append a micro-batch to the event history and read back the days needed for recomputation.

    These are the days within one lookback interval before or after any event in the batch. The history is
    partitioned by week and sorted by time, so older data is skipped during file listing and scans.
    """
    events_df = batch_df.withColumns(
        {"day": period_number(_TIME, DAY), "batch": lit(batch_id).cast("long")}
    )
    boundary_days = [
        collect_set(period_number(col(_TIME) + offset, DAY))
        for offset in (-_LOOKBACK_SECONDS, _LOOKBACK_SECONDS)
    ]
    observation = Observation()
    sorted_df = (
        events_df.observe(observation, array_union(*boundary_days).alias("days"))
        .withColumn("week", period_number(_TIME, WEEK))
        .sortWithinPartitions("week", "batch", _TIME)
    )
    replace_partitions(sorted_df, path, "week", "batch")

    days = observation.get["days"]
    weeks = sorted({day * DAY // WEEK for day in days})
    return read_or_empty(
        spark, events_df.schema, path, [f"week={week}" for week in weeks]
    ).filter(col("day").isin(days))
