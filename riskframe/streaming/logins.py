"""Streaming jobs on login events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, when
from pyspark.sql.types import StructType

from riskframe.functions.times import DAY, HOUR, MINUTE, WEEK, period_number
from riskframe.functions.values import null_to_false
from riskframe.operators.relational import explode_rows, union_by_name
from riskframe.operators.sessions import merge_sessions, sessionize
from riskframe.plans.features.signals import login_failed, login_succeeded
from riskframe.schemas import LOGIN_EVENTS
from riskframe.sources.keyed import KeyedTable
from riskframe.sources.scratch import Staged, resolve_output_dir
from riskframe.sources.tables import read_or_empty, table_path
from riskframe.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    build_foreach_batch_writer,
    build_parquet_writer,
    read_stream,
    run,
)

_STORED_LOGIN_COLUMNS = (
    "user_id",
    "login_ts",
    "login_epoch",
    "device_id",
    "ip_address",
    "ip_country",
    "os",
    "login_success",
    "auth_method",
)
_SESSION_KEY_COLUMNS = ["user_id", "device_id"]
_SESSION_AGGREGATIONS = {
    "n_attempts": F.sum,
    "n_failed": F.sum,
    "first_success_epoch": F.min,
}
# Sentinel partition for sessions longer than a day. All others are partitioned by start week, so they can be
# looked up from a login's timestamp.
_LONG_SESSION_PARTITION = -(10**9)
_SESSION_SCHEMA = (
    "user_id string, device_id string, start_epoch long, end_epoch long, "
    "n_attempts long, n_failed long, first_success_epoch long"
)


def stream_load_logins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each delivered login row into a table exactly once, adding its epoch seconds and IP country."""
    output_root = resolve_output_dir(spark, output_dir)
    path = table_path(output_root, "streamed_logins")
    logins_df = read_stream(spark, data_dir, LOGIN_EVENTS, pace).select(
        *_STORED_LOGIN_COLUMNS
    )
    run(
        spark,
        pace,
        build_parquet_writer(logins_df, path, output_root, "streamed_logins"),
    )
    return read_or_empty(spark, logins_df.schema, path)


def stream_failed_login_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_failures: int = 3,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Detect users with at least ``min_failures`` failed logins in one-hour windows sliding every 15 minutes."""
    output_root = resolve_output_dir(spark, output_dir)
    offsets = range(0, HOUR, 15 * MINUTE)

    def build_window_aggregates(offset: int) -> dict[str, Column]:
        window_start = col("hour") * HOUR + offset
        in_window = col("login_epoch").between(window_start, window_start + HOUR - 1)
        return {
            "window_start": window_start,
            "n_attempts": count_if(in_window),
            "n_failed": count_if(in_window & login_failed()),
            "n_succeeded": count_if(in_window & login_succeeded()),
        }

    # Windows that start in the same hour share a state row, so a login updates two rows instead of four.
    start_hours = sequence(
        period_number(col("login_epoch") - offsets[-1], HOUR),
        period_number("login_epoch", HOUR),
    )
    windows_df = (
        read_stream(spark, data_dir, LOGIN_EVENTS, pace)
        .filter(col("user_id").isNotNull())
        .withColumn("hour", explode(start_hours))
        .groupBy("user_id", "hour")
        .agg(explode_rows(map(build_window_aggregates, offsets)))
        .drop("hour")
    )
    # Counts only increase, so a window that has been written never needs to be deleted.
    suspicious_df = windows_df.filter(col("n_failed") >= min_failures)
    table = KeyedTable(
        spark,
        f"{output_root}/failed_login_windows",
        suspicious_df.schema,
        ("user_id", "window_start"),
    )
    run(
        spark,
        pace,
        build_foreach_batch_writer(
            suspicious_df, table.merge, output_root, "failed_login_windows"
        ),
    )
    return table.read()


def stream_login_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap: int = 30 * MINUTE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize logins by user and device, tracking failure counts and the first successful login.

    Spark's session windows require a watermark and therefore drop late rows. Instead, each micro-batch's
    sessions are merged with the stored sessions, so a late login can combine two existing sessions into one.
    Sessions are partitioned by week, and each micro-batch reads only the weeks that its logins can affect.
    """
    output_root = resolve_output_dir(spark, output_dir)
    is_long_session = col("end_epoch") - col("start_epoch") > DAY
    table = KeyedTable(
        spark,
        f"{output_root}/login_sessions",
        StructType.fromDDL(_SESSION_SCHEMA),
        key=(*_SESSION_KEY_COLUMNS, "start_epoch", "end_epoch"),
        part=when(is_long_session, _LONG_SESSION_PARTITION).otherwise(
            period_number("start_epoch", WEEK)
        ),
    )
    attempts_df = read_stream(spark, data_dir, LOGIN_EVENTS, pace).select(
        *_SESSION_KEY_COLUMNS,
        "login_epoch",
        lit(1).alias("n_attempts"),
        null_to_false(login_failed()).cast("int").alias("n_failed"),
        when(login_succeeded(), col("login_epoch")).alias("first_success_epoch"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert_sessions(
            table,
            sessionize(
                batch_df,
                _SESSION_KEY_COLUMNS,
                "login_epoch",
                gap,
                _SESSION_AGGREGATIONS,
            ),
            gap,
            batch_id,
        )

    run(
        spark,
        pace,
        build_foreach_batch_writer(
            attempts_df, process_batch, output_root, "login_sessions"
        ),
    )
    return table.read()


def _upsert_sessions(
    table: KeyedTable, sessions_df: DataFrame, gap: int, version: int
) -> None:
    if version == 0:
        table.replace(sessions_df, version)
        return
    with Staged(sessions_df) as incoming:
        week_bounds = period_number(
            col("start_epoch") - gap - DAY, WEEK
        ), period_number(col("end_epoch") + gap, WEEK)
        # Safe to collect: there is only one row per calendar week.
        weeks = [
            row[0]
            for row in incoming.frame.select(explode(sequence(*week_bounds)))
            .distinct()
            .collect()
        ]
        candidates_df = table.read(
            before=version, parts=[_LONG_SESSION_PARTITION, *weeks]
        )
        existing_df = candidates_df.join(
            incoming.frame, _SESSION_KEY_COLUMNS, "left_semi"
        )
        with Staged(
            merge_sessions(
                union_by_name([existing_df, incoming.frame]),
                _SESSION_KEY_COLUMNS,
                gap,
                _SESSION_AGGREGATIONS,
            )
        ) as merged:
            superseded_df = existing_df.join(merged.frame, list(table.key), "left_anti")
            table.merge(merged.frame, version, deleted_keys=superseded_df)
