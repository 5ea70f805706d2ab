"""Small relational helpers: projections, lookups, unions and joins."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, to_json, xxhash64

from riskframe.functions.values import ColumnOrName, Names, as_column, as_names


def project(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select, order and rename columns using a mapping of output name to source column."""
    return df.select(*alias_columns(columns))


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def point_lookup(df: DataFrame, key: str, value: object, columns: Names) -> DataFrame:
    """Return the rows where ``key`` equals ``value``. Predicate pushdown lets the scan skip row groups."""
    return df.filter(col(key) == lit(value)).select(*as_names(columns))


def preview_as_json(df: DataFrame, n: int) -> DataFrame:
    """Return ``n`` arbitrary rows as JSON in a ``row`` column, so different schemas can be shown together."""
    row_json = to_json(struct(*df.columns), {"ignoreNullFields": "false"})
    return df.limit(n).select(row_json.alias("row"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_rows(rows: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Return a generator for ``select`` that explodes each input row into one output row per mapping."""
    return inline(array(*[struct(*alias_columns(row)) for row in rows]))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work, but only if the input has few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, by: Names, how: str = "inner"
) -> DataFrame:
    """Join to a DataFrame that was just aggregated by the join key, preserving skew join optimization.

    Spark would reuse the aggregate's partitioning for such a join, but AQE only splits a skewed join
    when both sides are freshly shuffled. Adding the key's hash to the join keys forces Spark to
    reshuffle ``agg_df``. Null keys never match.
    """
    keys = as_names(by)
    hash_cols = {"_key_hash": xxhash64(*keys)}
    return (
        df.withColumns(hash_cols)
        .join(agg_df.withColumns(hash_cols), [*hash_cols, *keys], how)
        .drop(*hash_cols)
    )
