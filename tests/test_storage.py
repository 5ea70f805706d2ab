"""Tests for sinks, keyed tables, temporary staging and JDBC access."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from riskframe.sources import sinks
from riskframe.sources.jdbc import CONF_PREFIX, Database
from riskframe.sources.keyed import KeyedTable
from riskframe.sources.scratch import Staged, get_checkpoint_dir
from tests.support import assert_same_rows, frame, settings, simulate_incomplete_write


def test_append_matches_columns_by_name(spark, tmp_path):
    initial_result = sinks.replace_table(
        frame(spark, "a long, b string", [(1, "x")]), str(tmp_path / "t")
    )
    append_result = sinks.append_table(
        frame(spark, "b string, c int, a int", [("y", 0, 2)]),
        str(tmp_path / "t"),
        initial_result.frame.schema,
    )
    assert (initial_result.rows, append_result.rows) == (1, 1)
    assert_same_rows(append_result.frame.collect(), [(1, "x"), (2, "y")])


def test_overwrite_clears_listed_date_partitions_with_no_new_rows(spark, tmp_path):
    schema = "n int, day string"
    path = str(tmp_path / "t")
    sinks.replace_table(
        frame(spark, schema, [(1, "mon"), (2, "tue"), (3, "wed"), (4, None)]),
        path,
        "day",
    )
    sinks.overwrite_date_partitions(
        frame(spark, schema, [(5, "mon")]), path, "day", ["mon", "tue", None]
    )
    assert_same_rows(
        spark.read.schema(schema).parquet(path).collect(), [(5, "mon"), (3, "wed")]
    )


def test_clustered_write_sorts_rows_and_splits_hot_key(spark, tmp_path):
    row_id = col("id")
    df = spark.range(3000).select(
        when(row_id % 3 == 0, 50).otherwise(row_id % 100).alias("key"),
        (-row_id).alias("t"),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert sinks.write_clustered(df, str(tmp_path / "t"), "key", "t").rows == 3000
    rows_by_file = [
        pq.read_table(path).to_pylist()
        for path in sorted((tmp_path / "t").glob("part-*"))
    ]
    stored_rows = [
        (row["key"], row["t"]) for file_rows in rows_by_file for row in file_rows
    ]
    assert stored_rows == sorted(stored_rows)
    assert max(map(len, rows_by_file)) < 600


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("key int, v int"),
        ("key",),
        changes_per_snapshot=3,
    )


def test_merge_is_idempotent_across_snapshots(spark, tmp_path, keyed):
    assert keyed.read().isEmpty()
    for version in range(6):
        updates_df = frame(spark, "key int, v int", [(version, 0), (100, version)])
        for _ in range(2):
            keyed.merge(
                updates_df,
                version,
                deleted_keys=frame(spark, "key int", [(version - 2,)]),
            )
    assert (tmp_path / "snapshot=3").exists()
    assert keyed.next_version() == 6
    assert_same_rows(keyed.read().collect(), [(4, 0), (5, 0), (100, 5)])
    assert_same_rows(keyed.read(before=3).collect(), [(1, 0), (2, 0), (100, 2)])


def test_small_merges_do_not_rewrite_large_table(spark, tmp_path, keyed):
    keyed.replace(spark.range(50_000).selectExpr("int(id) AS key", "hash(id) AS v"), 0)
    for version in range(1, 4):
        keyed.merge(frame(spark, "key int, v int", [(7, version)]), version)
    assert [path.name for path in tmp_path.glob("snapshot=*")] == ["snapshot=0"]
    assert_same_rows(keyed.read().filter("key = 7").collect(), [(7, 3)])


def test_uncommitted_merge_is_ignored(spark, tmp_path, keyed):
    for version in range(2):
        keyed.merge(frame(spark, "key int, v int", [(1, version)]), version)
    simulate_incomplete_write(tmp_path / "change=1")
    assert keyed.next_version() == 1
    assert_same_rows(keyed.read().collect(), [(1, 0)])


def test_read_prunes_unrequested_partitions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("key int, v int"),
        ("key",),
        2,
        part=col("key") % 4,
    )
    table.replace(frame(spark, "key int, v int", [(key, 0) for key in range(8)]), 0)
    for version, key in enumerate([1, 2, 5], start=1):
        table.merge(
            frame(spark, "key int, v int", [(key, 9)]),
            version,
            deleted_keys=frame(spark, "key int", [(0,)]),
        )
    assert_same_rows(table.read(parts=[0, 1, 7]).collect(), [(1, 9), (4, 0), (5, 9)])
    assert all("/part=2/" in file for file in table.read(parts=[2]).inputFiles())
    assert table.read().count() == 7
    assert table.read(parts=[]).isEmpty()


def test_staging_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_entries = set(checkpoint_dir.iterdir())
    with Staged(spark.range(10), keep=col("id") < 3, total=F.sum("id")) as staged:
        assert (staged.rows, staged.totals, staged.frame.count()) == (
            3,
            {"total": 45},
            3,
        )
        assert all(str(checkpoint_dir) in file for file in staged.frame.inputFiles())
    assert set(checkpoint_dir.iterdir()) == initial_entries


def test_cluster_requires_checkpoint_dir_and_database_config():
    conf = SimpleNamespace(get={"spark.master": "yarn"}.get, getAll={})
    cluster_session = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    with pytest.raises(RuntimeError, match="every executor can reach"):
        Database.configured(cluster_session)


def test_database_round_trip(spark):
    schema = "id string, n long, x double, note string"
    rows = [
        ("a", 1, 0.1, " padded "),
        ("b", None, None, None),
        ("c", 900, -2.0, "\U0001f600" * 40_000),
    ]
    database = Database.configured(spark)
    for _ in range(2):
        assert (
            database.replace_table(frame(spark, schema, rows), "things", key="id") == 3
        )
    assert_same_rows(database.read_table("things", split_by="n").collect(), rows)

    assert (
        database.append_table(frame(spark, "n long, id string", [(5, "d")]), "things")
        == 1
    )
    assert database.query('SELECT SUM("n") AS total FROM things').first()[0] == 906
    with pytest.raises(Exception, match="duplicate key"):
        database.append_table(frame(spark, "id string", [("a",)]), "things")


def test_database_reads_spark_conf_and_omits_secrets_from_repr(spark):
    # The URL and password are dummy test values.
    with settings(
        spark,
        {
            f"{CONF_PREFIX}url": "jdbc:example:payments",
            f"{CONF_PREFIX}password": "made-up",
        },
    ):
        database = Database.configured(spark)
    assert (database.url, database.options) == (
        "jdbc:example:payments",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)


def test_key_length_is_limited_only_when_database_requires_it(spark):
    assert Database(spark, "jdbc:postgresql:payments").key_type is None
    long_keys_df = frame(
        spark, "id string", [("k" * 5000 + suffix,) for suffix in "ab"]
    )
    assert (
        Database.configured(spark).replace_table(long_keys_df, "long_keys", key="id")
        == 2
    )
