"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.operators.relational import repartition_if_small
from riskframe.sources.paths import write_bytes
from riskframe.sources.scratch import create_scratch_dir

Columns = Mapping[str, object]

# Processing a text batch requires about 10x its size in memory.
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "riskframe-modules.zip"


def select_document_texts(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (nulls replaced with empty strings) and ``extra_cols``.

    Small inputs are repartitioned to parallelize expensive per-row processing.
    """
    return repartition_if_small(
        docs_df.select("doc_id", text_or_empty().alias("text"), *extra_cols), "doc_id"
    )


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow record batch and build a DataFrame from the returned columns."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow record batches.

    Batches are never empty, and only single-row batches can exceed ``BATCH_BYTES``.
    """
    _prepare_session(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_oversized_batch(batch)
        ):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def arrow_column(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF, so the DataFrame's other columns stay in the JVM."""

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in _split_oversized_batch(values)]
        )

    _prepare_session(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)(column)


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if it is unset, and distribute this package to the executors.

    Both the JVM and the Python worker buffer batches, so Spark should send them small enough to need no splitting.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES * 15 // 16)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package once per SparkContext, so executors can import it without having it installed."""
    sc = spark.sparkContext
    # A package imported from an archive has already been distributed via --py-files.
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
    archive_path = f"{create_scratch_dir(spark)}/{_ARCHIVE_NAME}"
    write_bytes(spark, archive_path, zip_buffer.getvalue())
    sc.addPyFile(archive_path)


def _split_oversized_batch[Rows: (pa.RecordBatch, pa.Array)](
    batch: Rows,
) -> Iterator[Rows]:
    num_chunks = min(len(batch), batch.nbytes // BATCH_BYTES + 1)
    if num_chunks == 1:
        yield batch
        # Arrow's memory pool would otherwise retain this batch's memory, preventing NumPy from reusing it.
        pa.default_memory_pool().release_unused()
        return
    for i in range(num_chunks):
        yield from _split_oversized_batch(
            batch[len(batch) * i // num_chunks : len(batch) * (i + 1) // num_chunks]
        )
