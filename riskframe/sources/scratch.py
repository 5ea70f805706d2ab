"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. They survive executor loss, and their accurate
size statistics let Spark decide whether to broadcast them.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from riskframe.session import is_local_mode
from riskframe.sources.paths import hadoop_path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-process session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    scratch_dir = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/riskframe-{uuid.uuid4().hex}"
    )
    file_system, path = hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch directory for a trial run."""
    return output_dir or create_scratch_dir(spark)


class Staged:
    """An intermediate result, computed once and materialized in scratch space.

    ``frame`` reads the staged data and ``rows`` is its row count. Aggregates passed by keyword are computed
    during the write, without a second pass, and stored in ``totals``. They cover all input rows, including
    those filtered out by the ``keep`` predicate. ``partition_by`` and ``compression`` are passed to the
    Parquet writer.
    """

    def __init__(
        self,
        frame: DataFrame,
        keep: Column | None = None,
        partition_by: str | None = None,
        compression: str | None = None,
        **totals: Column,
    ) -> None:
        spark = frame.sparkSession
        self._folder = create_scratch_dir(spark)
        observation = Observation()
        keep = lit(True) if keep is None else keep
        aggregates = [
            count_if(keep).alias("_rows"),
            *(expr.alias(name) for name, expr in totals.items()),
        ]
        writer = frame.observe(observation, *aggregates).filter(keep).write
        writer.parquet(
            f"{self._folder}/rows", partitionBy=partition_by, compression=compression
        )
        self.totals: dict[str, Any] = dict(observation.get)
        self.rows: int = self.totals.pop("_rows")
        self._schema = frame.schema
        self.frame = self.read_with(spark)

    def __enter__(self) -> "Staged":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def read_with(self, spark: SparkSession) -> DataFrame:
        """Read the staged data in the given session, since a stateful stream's own session has AQE disabled."""
        return spark.read.schema(self._schema).parquet(f"{self._folder}/rows")

    def discard(self) -> None:
        """Delete the staging directory. ``frame`` must not be read afterwards."""
        file_system, path = hadoop_path(self.frame.sparkSession, self._folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space so downstream steps can reuse it without recomputation."""
    return Staged(frame).frame
