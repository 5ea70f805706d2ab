"""Skew-tolerant operations on groups of duplicates, using only DataFrame functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from riskframe.sources.scratch import Staged

# Maximum number of 8-byte ids to broadcast.
MAX_BROADCAST_IDS = 2_000_000

Aggregate = tuple[Callable[[Column], Column], Column]


def with_group_totals(df: DataFrame, key: str, **aggregates: Aggregate) -> DataFrame:
    """Add group aggregates to each row, each specified as (``F.sum``, ``F.min`` or ``F.max``, input column).

    ``df`` needs a unique ``row_key``, which is used to salt the groups. Partial aggregates are computed per
    salt, merged, and joined back on key and salt, so no step shuffles a whole group to one partition.
    """
    salted = _with_salt(df)
    partials = salted.groupBy(key, "salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    group_window = Window.partitionBy(key)
    merged = partials.withColumns(
        {
            name: agg_fn(col(name)).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(merged, [key, "salt"]).drop("salt")


def salted_left_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join ``df`` (with a unique ``row_key``) to ``lookup`` (one row per key), salting the join key to avoid skew."""
    salted = _with_salt(df)
    return salted.join(
        salted.select(key, "salt").distinct().join(lookup, key), [key, "salt"], "left"
    ).drop("salt")


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the documents whose id has ``kept`` set to true in ``decisions``, preserving all columns.

    Rows with the same id and text are deduplicated, and id matching is null-safe. Only ids with a row to remove
    are joined. If there are at most ``max_broadcast_ids`` of them, they are broadcast to avoid shuffling text.
    """
    per_id = decisions.groupBy("doc_id").agg(
        count("*").alias("rows"), F.max("kept").alias("kept")
    )
    affected_ids = Staged(
        per_id.filter((col("rows") > 1) | ~col("kept")), repeated=count_if("kept")
    )

    def join_on_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast(ids) if affected_ids.rows <= max_broadcast_ids else ids
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)

    unaffected_docs = join_on_ids(affected_ids.frame.select("doc_id"), "left_anti")
    if not affected_ids.totals["repeated"]:
        return unaffected_docs
    duplicate_docs = join_on_ids(
        affected_ids.frame.filter("kept").select("doc_id"), "left_semi"
    )
    return unaffected_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def with_row_key(df: DataFrame) -> DataFrame:
    """Add a unique ``row_key``. Stage the result before use, otherwise a task retry may change the keys."""
    return df.withColumn("row_key", monotonically_increasing_id())


def _with_salt(df: DataFrame) -> DataFrame:
    """Add a ``salt`` column, sized so that a group with a third of all rows splits into partition-sized buckets."""
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 3 + 1
    return df.withColumn("salt", pmod(xxhash64("row_key"), lit(n_salts)))
