"""Structured Streaming helpers for reading file sources and running queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from riskframe.schemas import Table
from riskframe.sources.tables import with_derived_columns

_STATE_STORE_CONF = {
    # Use RocksDB because state that never expires would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_NUM_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limits for a streaming job.

    Without an ``interval``, such as ``"1 minute"``, the job processes the available files and
    returns. ``files_per_batch``, if set, overrides ``bytes_per_batch``.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 64 << 30


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, trigger_config: Pace
) -> DataFrame:
    """Read a table in ``data_dir`` as a file stream and add its derived columns."""
    # By default Spark ignores a new file whose modification time is a week older than the newest file's.
    reader = spark.readStream.schema(table.schema).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", trigger_config.bytes_per_batch)
    # A streaming source rejects a single file path but accepts a glob, which can match a file or a directory.
    path_glob = f"{data_dir.rstrip('/')}/{{{table.name}}}.parquet"
    return with_derived_columns(reader.parquet(path_glob), table)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep only the first row for each key, regardless of how late its duplicates arrive.

    Streaming ``dropDuplicates`` shuffles all rows for a key to one task. A salted pass runs first to
    spread the deduplication of hot keys across many tasks.
    """
    salted = stream.withColumn("_salt", spark_partition_id() % _NUM_SALT_BUCKETS)
    return salted.dropDuplicates([key, "_salt"]).drop("_salt").dropDuplicates([key])


def build_foreach_batch_writer(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    checkpoint_name: str,
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each micro-batch's new or updated rows and its batch ID.

    The last batch can be replayed after a restart, so ``write_batch`` must be idempotent.
    """
    return (
        _build_checkpointed_writer(stream, output_dir, checkpoint_name)
        .outputMode("update")
        .foreachBatch(write_batch)
    )


def build_parquet_writer(
    stream: DataFrame, path: str, output_dir: str, checkpoint_name: str
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table. The file sink's metadata log ensures exactly-once output."""
    return (
        _build_checkpointed_writer(stream, output_dir, checkpoint_name)
        .format("parquet")
        .option("path", path)
    )


def run(spark: SparkSession, trigger_config: Pace, *writers: DataStreamWriter) -> None:
    """Run the queries concurrently until all of them finish or one fails."""
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    active_queries = []
    try:
        with _apply_state_store_defaults(spark):
            active_queries.extend(
                writer.trigger(**trigger_options).start() for writer in writers
            )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _build_checkpointed_writer(
    stream: DataFrame, output_dir: str, checkpoint_name: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoints/{checkpoint_name}"
    )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query keeps the values it started with."""
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
