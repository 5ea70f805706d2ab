"""Data-quality checks that work on any table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from riskframe.errors import LoadError
from riskframe.functions.times import parse_timestamp, seconds_early
from riskframe.operators.relational import explode_rows, project, union_by_name

_MAX_IDS_IN_ERROR = 20


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("n"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count as ``(table_name, n)``."""
    return union_by_name(
        row_count(df).select(lit(name).alias("table_name"), "n")
        for name, df in tables.items()
    )


def join_cardinality(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the row count ``n`` of inner-joining the facts to all ``dimensions``, which are keyed by join column.

    Facts are pre-aggregated by their join keys, so that only distinct key combinations are joined.
    """
    key_counts = facts.groupBy(*dimensions).agg(F.count("*").alias("_rows"))
    for key, dimension in dimensions.items():
        key_counts = key_counts.join(dimension.select(key), key)
    return key_counts.agg(zeroifnull(F.sum("_rows")).alias("n"))


def combine_counts(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Combine scalar counts ``n`` into a single row with one column per name."""
    return union_by_name(count.toDF(name) for name, count in counts.items()).agg(
        *[F.max(name).alias(name) for name in counts]
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, n)`` for each key that occurs more than once. Null keys form one group."""
    return df.groupBy(key).agg(F.count("*").alias("n")).filter(col("n") > 1)


def value_frequencies(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return ``(column_name, value, n)`` for a label-to-column mapping. Values are cast to string and include nulls."""
    # Categorical columns have few distinct combinations, so pre-aggregating reduces the rows to unpivot.
    combination_counts = df.groupBy(*columns.values()).agg(F.count("*").alias("_rows"))
    unpivot_exprs = [
        {"column_name": lit(label), "value": col(name).cast("string")}
        for label, name in columns.items()
    ]
    return (
        combination_counts.select("_rows", explode_rows(unpivot_exprs))
        .groupBy("column_name", "value")
        .agg(F.sum("_rows").alias("n"))
    )


def missing_keys(
    child: DataFrame, parent: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return ``(key, n_rows, *extra_aggs)`` for each ``child`` key, including null, with no match in ``parent``.

    The child is aggregated before the join, so a hot key contributes only one row.
    """
    key_counts = child.groupBy(key).agg(F.count("*").alias("n_rows"), *extra_aggs)
    return key_counts.join(parent.select(key), key, "left_anti")


def find_children_before_parent(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    child_time_col: str,
    parent_time_col: str,
) -> DataFrame:
    """Return ``child`` rows whose parsed timestamp is strictly before their parent's, adding ``seconds_early``."""
    parent_times = parent.select(
        key, parse_timestamp(parent_time_col).alias("_parent_at")
    )
    joined_df = child.withColumn("_child_at", parse_timestamp(child_time_col)).join(
        parent_times, key
    )
    seconds_early_expr = seconds_early("_child_at", "_parent_at").alias("seconds_early")
    return joined_df.select(*child.columns, seconds_early_expr).dropna(
        subset="seconds_early"
    )


def enforce_primary_keys(*keyed_tables: tuple[DataFrame, str]) -> None:
    """Raise :class:`LoadError` if any DataFrame's key column contains nulls or duplicates.

    The error message counts all violations and lists the first duplicate ids. Its ``repeated`` DataFrame lists them all.
    """
    violations = (
        union_by_name(_count_key_violations(df, key) for df, key in keyed_tables)
        .filter(col("n") > 0)
        .collect()
    )
    if violations:
        duplicates_df = union_by_name(
            project(
                find_duplicate_keys(df, key),
                {"key": lit(key), "id": col(key).cast("string"), "copies": "n"},
            )
            for df, key in keyed_tables
        )
        sample_rows = (
            duplicates_df.dropna()
            .orderBy("key", "id")
            .limit(_MAX_IDS_IN_ERROR)
            .collect()
        )
        details = [
            f"{row.key} {row.id!r} occurs {row.copies} times" for row in sample_rows
        ]
        raise LoadError(
            "; ".join(
                [
                    *(f"{violation}: {n}" for violation, n in sorted(violations)),
                    *details,
                ]
            ),
            duplicates_df,
        )


def _count_key_violations(df: DataFrame, key: str) -> DataFrame:
    violation_counts = {
        "null": F.sum(when(col(key).isNull(), col("_rows"))),
        "repeated": count_if(col(key).isNotNull() & (col("_rows") > 1)),
    }
    key_counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    return key_counts.select(
        explode_rows(
            {"fault": lit(f"{kind} {key}"), "n": n}
            for kind, n in violation_counts.items()
        )
    )
