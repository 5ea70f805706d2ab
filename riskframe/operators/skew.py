"""Skew handling: detecting hot keys and sizing shuffle partitions by row count to keep tasks small."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, grouping, xxhash64

from riskframe.functions.values import Names, as_names
from riskframe.operators.relational import union_by_name

HOT_KEY_ROWS_CONF = "spark.riskframe.busyKeyRows"
TASK_ROWS_CONF = "spark.riskframe.taskRows"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MIN_COALESCED_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
_MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

# Below this row count, processing a key in one task is cheaper than the extra stages needed to split it.
_MIN_HOT_KEY_ROWS = 30_000
_MAX_HOT_KEYS = 10_000
# Expected sample count for the smallest hot key, which gives a relative error of about 6%.
_EXPECTED_SAMPLE_HITS = 300
# A few hundred MB of wide rows. Tasks exceed this once their count hits the practical limit for a shuffle.
_DEFAULT_ROWS_PER_TASK = 750_000
_MAX_TASKS = 500_000


class SkewConditions(NamedTuple):
    """Predicates matching hot keys and hot (key, timestamp) pairs. Each is None if none were found."""

    keys: Column | None
    moments: Column | None


class LoadEstimate(NamedTuple):
    """Skew predicates for a set of DataFrames, with estimated total and hot-key row counts."""

    busy: SkewConditions
    rows: int
    busy_rows: int


def detect_skew(
    rows: DataFrame, by: Names, time_col: str, other_dfs: Sequence[DataFrame] = ()
) -> SkewConditions:
    """Detect hot keys across all inputs combined, and hot (key, timestamp) pairs in ``rows``."""
    return estimate_load(rows, by, time_col, other_dfs).busy


def estimate_load(
    rows: DataFrame,
    by: Names,
    time_col: str,
    other_dfs: Sequence[DataFrame] = (),
    n_sorts: int = 1,
) -> LoadEstimate:
    """Estimate the inputs' combined row count and hot keys, and the hot (key, timestamp) pairs in ``rows``.

    A key is hot if it alone would fill an average shuffle partition or a task that sorts it ``n_sorts`` times,
    or if its row count reaches ``spark.riskframe.busyKeyRows``, when set. At most the 10,000 largest keys are
    reported, as 8-byte hashes; no other key can then hold more than 1/5,000 of the rows. Inputs too small to
    contain a hot key are reported as having 0 rows.

    Counts come from a single pass that samples the key columns. They only select between two exact
    strategies, so an inaccurate estimate can affect performance but never correctness.
    """
    spark = rows.sparkSession
    configured_threshold = spark.conf.get(HOT_KEY_ROWS_CONF, None)
    min_rows = int(configured_threshold or _MIN_HOT_KEY_ROWS)
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / min_rows)
    key_hash = xxhash64(*[col(key).cast("string") for key in as_names(by)])
    key_time_hash = xxhash64(key_hash, time_col)

    primary_sample = rows.sample(fraction, seed=0).select(
        key_hash.alias("key"), key_time_hash.alias("moment")
    )
    sample = union_by_name(
        [
            primary_sample,
            *(
                df.sample(fraction, seed=0).select(key_hash.alias("key"))
                for df in other_dfs
            ),
        ]
    )
    counts = sample.rollup("key", "moment").agg(
        count("*").alias("hits"), grouping("moment").alias("all_moments")
    )
    counts = counts.filter(col("hits") >= min_rows * fraction)
    candidates = counts.orderBy(desc("hits")).limit(_MAX_HOT_KEYS + 1).collect()
    sample_size = candidates[0].hits if candidates else 0
    hot_threshold = min(
        sample_size / _get_shuffle_partitions(spark),
        _get_rows_per_task(spark) / n_sorts * fraction,
    )
    hot_groups = [
        row for row in candidates if configured_threshold or row.hits >= hot_threshold
    ]
    hot_keys = {
        row.key: row.hits
        for row in hot_groups
        if row.all_moments and row.key is not None
    }
    hot_key_times = [row.moment for row in hot_groups if row.moment is not None]
    conditions = SkewConditions(
        key_hash.isin(list(hot_keys)) if hot_keys else None,
        key_time_hash.isin(hot_key_times) if hot_key_times else None,
    )
    return LoadEstimate(
        conditions,
        round(sample_size / fraction),
        round(sum(hot_keys.values()) / fraction),
    )


def estimate_partition_count(spark: SparkSession, buffered_rows: int) -> int | None:
    """Return a partition count targeting at most ``spark.riskframe.taskRows`` rows each, or None if one is enough.

    The count is rounded up to a multiple of the default parallelism so that tasks run in full waves.
    ``buffered_rows`` counts a row once per sort within a task, because each sort buffers its own copy.
    """
    min_partitions = math.ceil(buffered_rows / _get_rows_per_task(spark))
    parallelism = spark.sparkContext.defaultParallelism
    return (
        min(math.ceil(min_partitions / parallelism) * parallelism, _MAX_TASKS)
        if min_partitions > 1
        else None
    )


def repartition_by_size(df: DataFrame, by: Names, buffered_rows: int) -> DataFrame:
    """Hash-partition into :func:`estimate_partition_count` partitions, which a window or join on ``by`` can reuse.

    On its own, Spark never exceeds the configured shuffle partition count, and it coalesces by compressed size.
    """
    n_partitions = estimate_partition_count(df.sparkSession, buffered_rows)
    return df.repartition(n_partitions, *as_names(by)) if n_partitions else df


def range_repartition_by_size(
    df: DataFrame, by: Names, buffered_rows: int
) -> DataFrame:
    """Like :func:`repartition_by_size`, but for a few large groups that would often hash to the same partition.

    Range partitioning gives roughly equal partitions, at the cost of an extra pass to sample the input.
    """
    n_partitions = estimate_partition_count(df.sparkSession, buffered_rows)
    return df.repartitionByRange(n_partitions, *as_names(by)) if n_partitions else df


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily raise the session's shuffle and scan partition counts to at least :func:`estimate_partition_count`.

    Unlike :func:`repartition_by_size`, this preserves partial aggregation and skew join optimization, so it suits
    keys that may be skewed. It only affects actions that run while the context is active, and requires AQE.
    """
    n_partitions = estimate_partition_count(spark, rows) or 0
    effective_conf = {_INITIAL_PARTITIONS_CONF: _get_shuffle_partitions(spark)}
    # Without a minimum count, Spark sizes partitions by compressed bytes, which can mean millions of rows per task.
    for conf_key in (_MIN_COALESCED_PARTITIONS_CONF, _MIN_SCAN_PARTITIONS_CONF):
        effective_conf[conf_key] = int(
            spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
        )
    original_conf = {
        name: spark.conf.get(name, None)
        for name, n in effective_conf.items()
        if n < n_partitions
    }
    for name in original_conf:
        spark.conf.set(name, n_partitions)
    try:
        yield
    finally:
        for name, original_value in original_conf.items():
            if original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_CONF, None) or _DEFAULT_ROWS_PER_TASK)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
