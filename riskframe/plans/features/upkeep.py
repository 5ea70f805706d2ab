"""Backfill, incremental refresh and snapshot jobs that update stored features without a full rebuild."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit, when

from riskframe.functions.times import DAY, to_epoch_seconds
from riskframe.functions.values import any_of, null_to_false, null_safe_mismatch
from riskframe.operators.changes import (
    select_rows_for_recompute,
    get_latest_versions,
    filter_unapplied_updates,
)
from riskframe.operators.relational import alias_columns, union_by_name
from riskframe.operators.skew import shuffles_sized_for
from riskframe.plans.features import signals
from riskframe.schemas import LOGIN_EVENTS, TRANSFER_UPDATES, TRANSFERS, USERS
from riskframe.sources.keyed import KeyedTable
from riskframe.sources.scratch import materialize, resolve_output_dir
from riskframe.sources.sinks import overwrite_date_partitions, replace_table
from riskframe.sources.tables import read_raw, read_table, table_path

_KEY = TRANSFERS.key
_COUNT = "txns_prior_12h"
_AMOUNT = "amount_sent_prior_12h"
_VELOCITY_INPUTS = (_KEY, "update_id", "user_id", "created_epoch", "send_amount")


def backfill_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = date(2026, 3, 1),
    last_day: date = date(2026, 3, 31),
) -> DataFrame:
    """Recompute history-dependent features for a date range and overwrite only those partitions.

    History from before the range is included, so feature values do not depend on the range chosen.
    """
    if last_day < first_day:
        raise ValueError(
            f"the range ends on {last_day}, before it starts on {first_day}"
        )
    partition_dates = [
        str(first_day + timedelta(days=n))
        for n in range((last_day - first_day).days + 1)
    ]
    end_exclusive = last_day + timedelta(days=1)
    transfer_history = read_table(spark, data_dir, TRANSFERS, before=end_exclusive)

    df = signals.with_new_device(
        read_table(spark, data_dir, TRANSFERS, first_day, end_exclusive),
        transfer_history,
    )
    df = signals.build_recipient_history(
        transfer_history, ["distinct_senders_to_date"]
    ).attach_to_some(df)
    df = signals.build_sender_history(
        transfer_history, ["txns_prior_12h", "prior_avg"]
    ).attach_to_some(df)
    ratio = signals.amount_vs_prior_avg().alias("amount_vs_prior_avg")
    features = df.select(
        _KEY,
        "txns_prior_12h",
        ratio,
        "new_device",
        "distinct_senders_to_date",
        "created_date",
    )

    path = table_path(resolve_output_dir(spark, output_dir), "history_features")
    overwrite_date_partitions(features, path, "created_date", partition_dates)
    stored = spark.read.schema(features.schema).parquet(path)
    return stored.filter(
        col("created_date").between(partition_dates[0], partition_dates[-1])
    ).drop("created_date")


def refresh_velocity_after_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: float = 0.005,
) -> DataFrame:
    """Incrementally refresh the stored 12-hour velocity from the update feed and return the changes.

    The first run initializes the table from the base transfers. Amount changes within
    ``tolerance`` are written but not reported.
    """
    transfers = read_table(spark, data_dir, TRANSFERS).withColumn(
        "update_id", lit(None).cast("long")
    )
    initial = _with_velocity(transfers.select(*_VELOCITY_INPUTS))
    table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/velocity",
        initial.schema,
        (_KEY,),
    )
    feed = read_table(spark, data_dir, TRANSFER_UPDATES)
    with shuffles_sized_for(spark, transfers.count() + feed.count()):
        if table.next_version() == 0:
            table.replace(initial, 0)
        changes = refresh_velocity(table, feed)

    old_amount = col("old_amount")
    new_amount = col("new_amount")
    amount_changed = null_to_false(F.abs(new_amount - old_amount) > tolerance) | (
        old_amount.isNull() != new_amount.isNull()
    )
    return changes.filter(null_safe_mismatch("old_count", "new_count") | amount_changed)


def refresh_velocity(table: KeyedTable, feed: DataFrame) -> DataFrame:
    """Merge the feed into a stored velocity table, and return the old and new values of the merged rows.

    An update affects the 12 hours after both its old and its new (sender, timestamp). Only those windows
    are recomputed, using the input columns that the table stores alongside the features.
    """
    stored = table.read()
    latest_updates = get_latest_versions(
        feed.select(*_VELOCITY_INPUTS), _KEY, "update_id"
    )
    updates = materialize(
        filter_unapplied_updates(latest_updates, stored, _KEY, "update_id")
    )

    old_and_new_rows = union_by_name([updates, stored.join(updates, _KEY, "left_semi")])
    window_seconds = signals.SENDER_TRANSFER_MEASURES[_COUNT].seconds
    window_rows = select_rows_for_recompute(
        stored, old_and_new_rows, "user_id", "created_epoch", window_seconds
    ).join(updates, _KEY, "left_anti")
    inputs = union_by_name(
        [window_rows, updates.withColumn("affected", lit(True))]
    ).select(*_VELOCITY_INPUTS, "affected")
    recomputed = _with_velocity(materialize(inputs)).filter("affected")

    old_aliases = {
        "old_version": "update_id",
        "old_count": _COUNT,
        "old_amount": _AMOUNT,
    }
    has_changed = any_of(
        *[
            null_safe_mismatch(old_col, new_col)
            for old_col, new_col in old_aliases.items()
        ]
    )
    changed = materialize(
        recomputed.join(
            stored.select(_KEY, *alias_columns(old_aliases)), _KEY, "left"
        ).filter(has_changed)
    )
    table.merge(changed, table.next_version())
    return changed.select(
        _KEY,
        "old_count",
        col(_COUNT).alias("new_count"),
        "old_amount",
        col(_AMOUNT).alias("new_amount"),
    )


def _with_velocity(transfers: DataFrame) -> DataFrame:
    return signals.build_sender_history(transfers, [_COUNT, _AMOUNT]).attach()


def user_profile_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = date(2026, 6, 1),
) -> DataFrame:
    """Write per-user activity aggregates as of the start of ``cutoff``, overwriting that date's snapshot."""
    window_start = to_epoch_seconds(cutoff) - 30 * DAY
    transfers = read_table(spark, data_dir, TRANSFERS, before=cutoff)
    transfer_stats = transfers.groupBy("user_id").agg(
        count("*").alias("n_transfers"),
        count_if(col("created_epoch") >= window_start).alias("txns_30d"),
        avg("send_amount").alias("avg_amount"),
        count_distinct("recipient_id").alias("n_recipients"),
        count_distinct("device_id").alias("n_devices"),
        F.max("created_epoch").alias("last_transfer_epoch"),
    )
    logins = read_table(spark, data_dir, LOGIN_EVENTS, before=cutoff)
    login_stats = logins.groupBy("user_id").agg(
        count_if(signals.login_failed() & (col("login_epoch") >= window_start)).alias(
            "failed_logins_30d"
        ),
        F.max(when(signals.login_succeeded(), col("login_epoch"))).alias(
            "last_success_epoch"
        ),
    )
    profiles = (
        read_raw(spark, data_dir, USERS)
        .select("user_id")
        .join(transfer_stats, "user_id", "left")
        .join(login_stats, "user_id", "left")
        .fillna(
            0,
            [
                "n_transfers",
                "txns_30d",
                "n_recipients",
                "n_devices",
                "failed_logins_30d",
            ],
        )
    )
    path = table_path(resolve_output_dir(spark, output_dir), "user_profiles")
    return replace_table(profiles, f"{path}/cutoff={cutoff}").frame
