"""Top-k queries, exact ranks and running totals that avoid sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from riskframe.functions.values import ColumnOrName, Names, as_names
from riskframe.operators.skew import repartition_by_size, estimate_partition_count
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import create_report_df

# monotonically_increasing_id() stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, by: Names, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark plans a filtered ``row_number`` as a group limit before the shuffle, so each task emits at most
    ``k`` rows for a hot key. This applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_names(by)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def global_rank(
    df: DataFrame, order_by: Sequence[ColumnOrName], rank_col: str, *, n_rows: int = 0
) -> DataFrame:
    """Rank all rows from 1 by ``order_by``, which must have no ties.

    Rows are range-partitioned, sorted and materialized, so task retries cannot change the partition boundaries.
    A row's rank is its row number within its partition plus the row count of all preceding partitions. Pass an
    estimated ``n_rows`` to keep partitions small even if the session has few shuffle partitions configured.
    """
    n_partitions = estimate_partition_count(df.sparkSession, n_rows)
    sorted_df = df.orderBy(*order_by)
    if n_partitions:
        sorted_df = df.repartitionByRange(n_partitions, *order_by).sortWithinPartitions(
            *order_by
        )
    local_rank = (
        monotonically_increasing_id().bitwiseAND((1 << _ROW_OFFSET_BITS) - 1) + 1
    )
    staged_df = materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), rank_col: local_rank})
    )
    # Only one row per shuffle partition is collected and broadcast.
    offsets, offset = [], 0
    for partition_id, row_count in sorted(
        staged_df.groupBy("_range").count().collect()
    ):
        offsets.append({"_range": partition_id, "_offset": offset})
        offset += row_count
    joined_df = staged_df.join(
        broadcast(
            create_report_df(df.sparkSession, offsets, "_range int, _offset long")
        ),
        "_range",
    )
    return joined_df.select(
        *df.columns, (col("_offset") + col(rank_col)).alias(rank_col)
    )


def with_running_totals(
    df: DataFrame,
    by: Names,
    order_by: Sequence[ColumnOrName],
    *,
    n_rows: int = 0,
    **sum_cols: str,
) -> DataFrame:
    """Add per-group running totals, including tied rows. ``sum_cols`` maps output names to input columns.

    Rows are range-partitioned and materialized, so a large group is spread across tasks. Each total is the
    running sum within the row's partition plus the group's sum over preceding partitions. Null is a valid key.
    ``n_rows`` determines the partition count, as in :func:`global_rank`.
    """
    keys = as_names(by)
    partition_cols = {"_group": struct(lit(0), *keys), "_range": spark_partition_id()}
    n_partitions = estimate_partition_count(df.sparkSession, n_rows)
    partitioned_df = (
        df.repartitionByRange(n_partitions, *keys, *order_by)
        if n_partitions
        else df.repartitionByRange(*keys, *order_by)
    )
    staged_df = materialize(partitioned_df.withColumns(partition_cols))
    # For each group, this window holds only one row per range partition.
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = staged_df.groupBy(*partition_cols).agg(
        *[F.sum(column).alias(f"_{name}") for name, column in sum_cols.items()]
    )
    offsets = offsets.withColumns(
        {f"_{name}": F.sum(f"_{name}").over(preceding_window) for name in sum_cols}
    )

    def running_total(name: str) -> Column:
        return zeroifnull(f"_{name}") + F.sum(sum_cols[name]).over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )

    joined_df = repartition_by_size(staged_df, list(partition_cols), n_rows).join(
        offsets, list(partition_cols)
    )
    return joined_df.select(
        *df.columns, *[running_total(name).alias(name) for name in sum_cols]
    )
