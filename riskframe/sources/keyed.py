"""Idempotent upserts and deletes by key on plain Parquet, safe to retry after a failure."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from riskframe.sources.paths import (
    list_committed_partitions,
    is_committed,
    mark_committed,
    glob_paths,
    size_in_bytes,
)
from riskframe.sources.sinks import rebalance_by_partition
from riskframe.sources.tables import create_empty_df

_DELETED = "_deleted"
_PART = "part"
# Compaction threshold: listing more change directories than this would slow every read, regardless of their size.
_MAX_CHANGE_FOLDERS = 1024


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as a snapshot plus subsequent changes.

    Each write is versioned and goes to its own directory, which readers ignore until it is committed.
    Rewriting a version overwrites it, so a restarted job never applies a change twice.

    After every ``changes_per_snapshot`` merges, the changes are compacted into a new snapshot if they have
    reached a quarter of the current snapshot's size. This keeps reads fast and the compaction cost
    proportional to the change volume. Superseded directories are left to the storage retention policy.

    ``part`` is an optional integer partition expression derived from the key, such as a hash bucket or a
    week. Each version is partitioned by it, so reads that specify ``parts`` prune all other partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    changes_per_snapshot: int = 16
    part: Column | None = None

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the table has never been written."""
        return (
            max(self._versions("snapshot") + self._versions("change"), default=-1) + 1
        )

    def read(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current state, or the state prior to version ``before``, optionally pruned to ``parts``."""
        snapshot_version, change_versions = self._in_force(before)
        snapshot_dirs = self._folders(
            "snapshot", [] if snapshot_version is None else [snapshot_version], parts
        )
        snapshot_df = create_empty_df(self.spark, self.schema)
        if snapshot_dirs:
            snapshot_df = (
                self.spark.read.schema(self.schema)
                .parquet(*snapshot_dirs)
                .select(*self.schema.fieldNames())
            )
        change_dirs = self._folders("change", change_versions, parts)
        return (
            self._apply(snapshot_df, self._read_changes(change_dirs))
            if change_dirs
            else snapshot_df
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as a full snapshot. It may be derived from an earlier version of this table."""
        self._write(
            df.select(*self.schema.fieldNames()), f"{self.path}/snapshot={version}"
        )

    def merge(
        self, upserts_df: DataFrame, version: int, deleted_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``upserts_df`` and delete ``deleted_keys``. Keys must be unique across both inputs."""
        snapshot_version, change_versions = self._in_force(before=version)
        if snapshot_version is None:
            self.replace(upserts_df, version)
            return
        changes_df = upserts_df.select(
            *self.schema.fieldNames(), lit(False).alias(_DELETED)
        )
        if deleted_keys is not None:
            tombstones_df = deleted_keys.select(*self.key, lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        change_dir = f"{self.path}/change={version}"
        self._write(changes_df, change_dir)
        snapshot_exists = is_committed(self.spark, f"{self.path}/snapshot={version}")
        if snapshot_exists or self._snapshot_is_due(
            snapshot_version, [*change_versions, version]
        ):
            self.replace(
                self._apply(
                    self.read(before=version), self._read_changes([change_dir])
                ),
                version,
            )

    def _write(self, df: DataFrame, version_dir: str) -> None:
        if self.part is None:
            df.write.parquet(version_dir, "overwrite")
        else:
            partitioned_df = rebalance_by_partition(
                df.withColumn(_PART, self.part), _PART
            )
            partitioned_df.write.option("partitionOverwriteMode", "static").parquet(
                version_dir, "overwrite", _PART
            )
        mark_committed(self.spark, version_dir)

    def _folders(
        self, kind: str, versions: list[int], parts: Collection[int] | None
    ) -> list[str]:
        version_dirs = [f"{self.path}/{kind}={version}" for version in versions]
        if parts is None:
            return version_dirs
        partition_values = ",".join(map(str, parts))
        return [
            path
            for version_dir in version_dirs
            for path in glob_paths(
                self.spark, f"{version_dir}/{_PART}={{{partition_values}}}"
            )
        ]

    def _snapshot_is_due(
        self, snapshot_version: int, change_versions: list[int]
    ) -> bool:
        if len(change_versions) % self.changes_per_snapshot:
            return False
        change_bytes = sum(
            size_in_bytes(self.spark, f"{self.path}/change={version}")
            for version in change_versions
        )
        snapshot_bytes = size_in_bytes(
            self.spark, f"{self.path}/snapshot={snapshot_version}"
        )
        return (
            4 * change_bytes >= snapshot_bytes
            or len(change_versions) >= _MAX_CHANGE_FOLDERS
        )

    def _versions(self, kind: str, before: int | None = None) -> list[int]:
        versions = sorted(
            map(int, list_committed_partitions(self.spark, self.path, kind))
        )
        return [version for version in versions if before is None or version < before]

    def _in_force(self, before: int | None) -> tuple[int | None, list[int]]:
        """Return the latest snapshot version and the change versions that follow it."""
        snapshot_versions = self._versions("snapshot", before)
        if not snapshot_versions:
            return None, []
        return snapshot_versions[-1], [
            v for v in self._versions("change", before) if v > snapshot_versions[-1]
        ]

    def _read_changes(self, change_dirs: list[str]) -> DataFrame:
        """Read the latest change per key. A key has at most one row per version, so window partitions stay small."""
        schema = (
            StructType(list(self.schema)).add(_DELETED, "boolean").add("change", "long")
        )
        changes_df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*change_dirs)
        )
        latest_first = Window.partitionBy(*self.key).orderBy(desc("change"))
        return changes_df.withColumn("_age", row_number().over(latest_first)).filter(
            col("_age") == 1
        )

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(changes_df, list(self.key), "left_anti")
        return (
            changes_df.filter(~col(_DELETED))
            .select(*self.schema.fieldNames())
            .unionByName(unchanged_df)
        )
