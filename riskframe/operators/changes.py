"""Upsert versioned records and select the rows that need incremental recomputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, struct

from riskframe.functions.times import period_number
from riskframe.functions.values import Names, as_names
from riskframe.operators.relational import join_aggregate, project


def get_latest_versions(updates: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the highest-version row for each non-null key. Partial aggregation deduplicates before the shuffle."""
    latest_row = max_by(struct(*updates.columns), version_col).alias("_row")
    return (
        updates.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(latest_row)
        .select("_row.*")
    )


def filter_unapplied_updates(
    updates: DataFrame, target_df: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Return the updates that are newer than the target row for their key. A null version is treated as oldest."""
    return _drop_superseded(updates, target_df, key, version_col, ties_lose=True)


def upsert(
    target_df: DataFrame, updates: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Merge two DataFrames with unique keys, keeping the higher version for each key."""
    unapplied_df = filter_unapplied_updates(
        updates.select(*target_df.columns), target_df, key, version_col
    )
    return _drop_superseded(
        target_df, updates, key, version_col, ties_lose=False
    ).unionByName(unapplied_df)


def _drop_superseded(
    df: DataFrame, other_df: DataFrame, key: str, version_col: str, ties_lose: bool
) -> DataFrame:
    version = col(version_col)
    other_version = col("_version")
    other_df = project(other_df, {"_key": key, "_version": version_col}).filter(
        other_version.isNotNull()
    )
    is_superseded = version.isNull() | (
        (version <= other_version) if ties_lose else (version < other_version)
    )
    return df.join(other_df, (col(key) == col("_key")) & is_superseded, "left_anti")


def select_rows_for_recompute(
    df: DataFrame, changes: DataFrame, by: Names, time_col: str, window_seconds: int
) -> DataFrame:
    """Select the rows needed to recompute trailing-window metrics after events are inserted or deleted.

    ``changes`` holds the keys and timestamps of those events. The added ``affected`` column is true for every
    row whose trailing window may contain a change. The other rows are included only as lookback history.
    """
    join_keys = [*as_names(by), "_period"]
    period = period_number(time_col, window_seconds)
    expanded_df = changes.withColumn("_step", explode(lit([-1, 0, 1]))).withColumn(
        "_period", period + col("_step")
    )
    periods_df = expanded_df.groupBy(*join_keys).agg(
        (F.max("_step") >= 0).alias("affected")
    )
    return join_aggregate(
        df.withColumn("_period", period), periods_df, join_keys
    ).select(*df.columns, "affected")
