"""Exact medians for groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    percentile,
    percentile_approx,
    size,
)

from riskframe.functions.values import Names, as_names
from riskframe.operators.relational import join_aggregate
from riskframe.sources.scratch import materialize


def exact_median(
    df: DataFrame,
    by: Names,
    value_col: str,
    output_col: str,
    max_values: int = 50_000,
    pivots: int = 128,
) -> DataFrame:
    """Return each group's median, averaging the middle two values for even counts. Null keys are excluded.

    Spark's built-in median holds all of a group's distinct values in one task's memory, so it is only applied
    to groups with at most ``max_values`` distinct values. Larger groups are clamped first, with each iteration
    reducing their cardinality by a factor of about ``pivots``.
    """
    if not 8 <= pivots <= max_values:
        raise ValueError("pivots must lie between 8 and max_values")
    keys = as_names(by)
    non_null_df = df.dropna(subset=[*keys, value_col])
    value_counts = materialize(
        non_null_df.groupBy(*keys, value_col).agg(count("*").alias("_weight"))
    )
    while (
        not value_counts.groupBy(*keys)
        .count()
        .filter(col("count") > max_values)
        .isEmpty()
    ):
        value_counts = materialize(
            _clamp_to_median_range(value_counts, keys, value_col, pivots)
        )
    return value_counts.groupBy(*keys).agg(
        percentile(value_col, 0.5, col("_weight")).alias(output_col)
    )


def _clamp_to_median_range(
    value_counts: DataFrame, keys: list[str], value_col: str, pivots: int
) -> DataFrame:
    """Clamp values to a narrow range around their group's median, leaving the median unchanged.

    Approximate quantiles split each group into buckets, and exact counts identify the buckets containing the median.
    """
    quantiles = percentile_approx(
        value_col, [i / pivots for i in range(1, pivots)], 10 * pivots
    )
    splits = value_counts.groupBy(*keys).agg(quantiles.alias("_cuts"))
    buckets = (
        join_aggregate(value_counts, splits, keys)
        .groupBy(
            *keys,
            size(F.filter("_cuts", lambda split: split < col(value_col))).alias(
                "_slice"
            ),
        )
        .agg(
            F.min(value_col).alias("_low"),
            F.max(value_col).alias("_high"),
            F.sum("_weight").alias("_weight"),
        )
    )
    window = Window.partitionBy(*keys)
    cumulative = F.sum("_weight").over(window.orderBy("_slice"))
    total = F.sum("_weight").over(window)
    median_bounds = (
        buckets.withColumn(
            "_middle",
            (2 * cumulative >= total) & (2 * (cumulative - col("_weight")) <= total),
        )
        .filter("_middle")
        .groupBy(*keys)
        .agg(F.min("_low").alias("_low"), F.max("_high").alias("_high"))
    )
    clamped = least(greatest(value_col, "_low"), "_high").alias(value_col)
    return (
        join_aggregate(value_counts, median_bounds, keys)
        .groupBy(*keys, clamped)
        .agg(F.sum("_weight").alias("_weight"))
    )
