"""Sessionization: grouping each key's events into sessions separated by inactivity gaps."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from riskframe.functions.times import period_number
from riskframe.functions.values import Names, as_names

# Column name -> an aggregate function that can also merge its own partial results, such as sum, min or max.
SessionAggregates = Mapping[str, Callable[[str], Column]]


def sessionize(
    events: DataFrame,
    by: Names,
    time_col: str,
    gap: int,
    totals: SessionAggregates | None = None,
) -> DataFrame:
    """Return one row per session, with ``start_epoch``, ``end_epoch`` and the aggregates in ``totals``.

    A gap of more than ``gap`` seconds starts a new session. Events with a null key or timestamp are dropped.
    Events in the same time bucket of ``gap + 1`` seconds always share a session, so they are pre-aggregated.
    This reduces a hot key to one row per bucket, so its size is bounded by the time range.
    """
    keys, totals = as_names(by), totals or {}
    buckets = (
        events.dropna(subset=keys)
        .groupBy(*keys, period_number(time_col, gap + 1).alias("_period"))
        .agg(
            F.min(time_col).alias("start_epoch"),
            F.max(time_col).alias("end_epoch"),
            *_merged(totals)
        )
        .filter(col("start_epoch").isNotNull())
    )
    return merge_sessions(buckets, keys, gap, totals)


def merge_sessions(
    sessions: DataFrame, by: Names, gap: int, totals: SessionAggregates
) -> DataFrame:
    """Merge sessions with the same key that overlap or are at most ``gap`` seconds apart."""
    keys = as_names(by)
    window = Window.partitionBy(*keys).orderBy("start_epoch")
    max_previous_end = F.max("end_epoch").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("_after_gap", col("start_epoch") - max_previous_end > gap)
        .withColumn("_session", count_if("_after_gap").over(window))
        .groupBy(*keys, "_session")
        .agg(*_merged({"start_epoch": F.min, "end_epoch": F.max, **totals}))
        .drop("_session")
    )


def compute_membership_intervals(
    events: DataFrame, by: Names, member_col: str, time_col: str, seconds: int
) -> DataFrame:
    """Return the times at which each member enters and leaves its key's trailing window ``[t - seconds, t]``.

    The number of distinct members at time ``t`` is the count of ``enters`` up to ``t`` minus the count
    of ``leaves`` up to ``t``. This gives an exact sliding distinct count without maintaining a set.
    """
    keys = [*as_names(by), member_col]
    return sessionize(events, keys, time_col, gap=seconds).select(
        *keys,
        col("start_epoch").alias("enters"),
        (col("end_epoch") + seconds + 1).alias("leaves")
    )


def _merged(totals: SessionAggregates) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in totals.items()]
