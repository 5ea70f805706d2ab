"""Parquet table writers: full refresh, append, partition overwrite, and clustering."""

import uuid
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from riskframe.functions.times import DAY, month_number, period_number
from riskframe.functions.values import any_of
from riskframe.sources.paths import (
    exists,
    list_committed_partitions,
    hadoop_path,
    mark_committed,
    write_bytes,
)
from riskframe.sources.tables import MONTH, create_empty_df, create_report_df

# Directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Table readers ignore files and directories whose names start with an underscore.
_KEY_RANGES = "_key_ranges"
_SWAPPED = "_SWAPPED"
_SWAP_PLAN = "rows string, dates array<string>"


class WriteResult(NamedTuple):
    """The table as read back from storage, and the number of rows written."""

    frame: DataFrame
    rows: int


def replace_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> WriteResult:
    """Overwrite the entire table with ``frame``."""
    observed_df, observation = _attach_observation(frame, count("*"))
    observed_df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    mark_committed(frame.sparkSession, path)
    stored_df = (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )
    return WriteResult(stored_df, observation.get["value"])


def replace_by_date(frame: DataFrame, path: str, epoch_col: str) -> WriteResult:
    """Overwrite the table like :func:`replace_table`, with a layout optimized for date filters.

    The table is partitioned by ``month``. Within a partition, rows are clustered by day and sorted by time,
    so Parquet statistics allow data skipping by date. Large tables get many files per day, while small
    tables avoid the overhead of daily partitions.
    """
    clustered_df = rebalance_by_partition(
        frame.withColumn("_day", period_number(epoch_col, DAY)), "_day"
    ).drop("_day")
    return replace_table(
        clustered_df.withColumn(MONTH, month_number(epoch_col)).sortWithinPartitions(
            MONTH, epoch_col
        ),
        path,
        MONTH,
    )


def append_table(frame: DataFrame, path: str, schema: StructType) -> WriteResult:
    """Append rows to a table, matching columns by name. The result's ``rows`` is the number appended."""
    observed_df, observation = _attach_observation(
        frame.select(*schema.fieldNames()).to(schema), count("*")
    )
    observed_df.write.parquet(path, "append")
    return WriteResult(
        frame.sparkSession.read.schema(schema).parquet(path), observation.get["value"]
    )


def replace_partitions(frame: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``frame``, using dynamic partition overwrite."""
    frame.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_cols)
    )


def overwrite_date_partitions(
    frame: DataFrame, path: str, column: str, dates: Iterable[str | None]
) -> None:
    """Overwrite the given dates of a date-partitioned table with ``frame``.

    Listed dates with no rows in ``frame`` are truncated, which dynamic overwrite alone would not do.
    """
    written_dates = collect_set(coalesce(column, lit(_NULL_PARTITION)))
    observed_df, observation = _attach_observation(
        rebalance_by_partition(frame, column), written_dates
    )
    replace_partitions(observed_df, path, column)
    for empty_date in {day or _NULL_PARTITION for day in dates} - set(
        observation.get["value"]
    ):
        frame.drop(column).limit(0).write.parquet(
            f"{path}/{column}={empty_date}", "overwrite"
        )


def swap_date_partitions(
    frame: DataFrame, path: str, column: str, dates: Iterable[str | None], journal: str
) -> None:
    """Run :func:`overwrite_date_partitions` safely when ``frame`` is derived from the partitions it replaces.

    A failure mid-overwrite would lose the only copy of the data. The rows and the list of dates are therefore
    first staged in the ``journal`` directory, a write-ahead log that :func:`complete_pending_swap` can replay.
    """
    spark = frame.sparkSession
    entry_dir = f"{journal}/swap={max(map(int, list_committed_partitions(spark, journal, 'swap')), default=0) + 1}"
    plan = {"rows": f"rows-{uuid.uuid4().hex}", "dates": list(dates)}
    frame.write.parquet(f"{entry_dir}/{plan['rows']}")
    create_report_df(spark, [plan], _SWAP_PLAN).write.parquet(
        f"{entry_dir}/plan", "overwrite"
    )
    mark_committed(spark, entry_dir)
    complete_pending_swap(spark, frame.schema, path, column, journal)
    file_system, staging_path = hadoop_path(spark, f"{entry_dir}/{plan['rows']}")
    file_system.delete(staging_path, True)


def complete_pending_swap(
    spark: SparkSession, schema: StructType, path: str, column: str, journal: str
) -> None:
    """Apply the journal's latest swap if it is still pending. Call this before reading the table."""
    if swap_ids := list_committed_partitions(spark, journal, "swap"):
        entry_dir = f"{journal}/swap={max(map(int, swap_ids))}"
        if not exists(spark, f"{entry_dir}/{_SWAPPED}"):
            plan = spark.read.schema(_SWAP_PLAN).parquet(f"{entry_dir}/plan").first()
            overwrite_date_partitions(
                spark.read.schema(schema).parquet(f"{entry_dir}/{plan.rows}"),
                path,
                column,
                plan.dates,
            )
            write_bytes(spark, f"{entry_dir}/{_SWAPPED}", b"")


def write_clustered(frame: DataFrame, path: str, key: str, time: str) -> WriteResult:
    """Write ``frame`` sorted by key and then time, so that a filter on the key skips most row groups.

    Range partitioning on both columns spreads a hot key across several tasks and files, whereas hash
    bucketing would send it to just one. The input partition ID breaks ties on key and time.
    Each file's min and max key are recorded for :func:`read_clustered`.
    """
    partitioned_df = frame.withColumn(
        "_origin", spark_partition_id()
    ).repartitionByRange(key, time, "_origin")
    result = replace_table(
        partitioned_df.drop("_origin").sortWithinPartitions(key, time), path
    )
    keys_by_file = result.frame.select("_metadata.file_name", key).groupBy("file_name")
    keys_by_file.agg(F.min(key).alias("low"), F.max(key).alias("high")).write.parquet(
        f"{path}/{_KEY_RANGES}/files"
    )
    return result


def read_clustered(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    values: Collection[object],
) -> DataFrame:
    """Read the rows for the given key values from a clustered table, pruning files by their key ranges."""
    key_ranges_df = spark.read.parquet(f"{path}/{_KEY_RANGES}/files")
    files = key_ranges_df.filter(
        any_of(*[lit(value).between(col("low"), col("high")) for value in values])
    ).collect()
    if not files:
        return create_empty_df(spark, schema)
    df = spark.read.schema(schema).parquet(
        *[f"{path}/{file.file_name}" for file in files]
    )
    return df.filter(col(key).isin(list(values)))


def rebalance_by_partition(frame: DataFrame, column: str) -> DataFrame:
    """Rebalance on the partition column to avoid small files. Spark splits any skewed partitions."""
    return frame.hint("rebalance", column)


def _attach_observation(
    frame: DataFrame, aggregate: Column
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return frame.observe(observation, aggregate.alias("value")), observation
