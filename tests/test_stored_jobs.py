"""Tests for persisted job output, idempotent reruns and failure recovery."""

from datetime import date
from pathlib import Path

import pytest

from riskframe.errors import DataError
from riskframe.plans import alerts, features, ingest, quality
from riskframe.plans.ingest import plain_sql
from riskframe.plans.ingest.deliveries import read_committed_transfers
from riskframe.plans.plain_sql import MERGED_TABLES, prior_transfers
from riskframe.schemas import TRANSFERS
from riskframe.sources import sinks
from riskframe.sources.keyed import KeyedTable
from tests import awkward_data
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    settings,
    simulate_incomplete_write,
    write_tables,
)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


@pytest.fixture
def feed_in_pieces(tmp_path):
    """Split the edge-case update feed across data directories, with batches out of order and one duplicated."""
    tables = awkward_data.tables()
    return [
        write_tables(
            tmp_path / f"piece{i}",
            transfers=tables["transfers"],
            transfer_updates=[
                row
                for row in tables["transfer_updates"]
                if row["batch_no"] in batch_numbers
            ],
        )
        for i, batch_numbers in enumerate([(5, 4, 3), (1, 2, 3)])
    ]


def test_append_resumes_without_duplicate_or_partial_batches(spark, awkward, tmp_path):
    table_path = tmp_path / "delivered_transfers.parquet"
    report = sorted(
        ingest.append_transfer_batches(spark, awkward, str(tmp_path)).collect()
    )
    assert [row.batch_no for row in report if row.accepted] == [1, 4]

    [batch_4_dir] = table_path.glob("delivery=4-*")
    simulate_incomplete_write(batch_4_dir)
    assert (
        read_committed_transfers(spark, str(table_path)).count() == report[0].table_rows
    )
    committed_files = list_data_files(table_path) - list_data_files(batch_4_dir)
    assert_same_rows(
        ingest.append_transfer_batches(spark, awkward, str(tmp_path)).collect(), report
    )
    assert committed_files < list_data_files(table_path)
    stored_df = read_committed_transfers(spark, str(table_path))
    assert (
        stored_df.count()
        == stored_df.select("transaction_id").distinct().count()
        == report[-1].table_rows
    )


def test_reused_batch_number_with_different_rows_is_new_delivery(spark, tmp_path):
    def append_batch(name, *rows):
        updates = [
            {
                "update_id": 1,
                "batch_no": 1,
                "transaction_id": key,
                "send_amount": amount,
            }
            for key, amount in rows
        ]
        data_dir = write_tables(tmp_path / name, transfer_updates=updates)
        report = ingest.append_transfer_batches(
            spark, data_dir, str(tmp_path / "out")
        ).first()
        return report.accepted, report.stored_keys, report.table_rows

    assert (
        append_batch("first", ("A", 1.0))
        == append_batch("replay", ("A", 1.0))
        == (True, 0, 1)
    )
    assert append_batch("other keys", ("B", 1.0), ("C", 1.0)) == (True, 0, 3)
    assert append_batch("other amount", ("A", 2.0)) == (False, 1, 3)
    stored_df = read_committed_transfers(
        spark, str(tmp_path / "out/delivered_transfers.parquet")
    )
    assert_same_rows(
        stored_df.select("transaction_id", "send_amount").collect(),
        [(key, 1.0) for key in "ABC"],
    )


def test_stored_tables_do_not_require_spark_success_markers(spark, awkward, tmp_path):
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}):
        for _ in range(2):
            merged_df = ingest.upsert_transfers(spark, awkward, str(tmp_path))
            assert_matches_sql(merged_df, awkward, plain_sql.UPSERT_TRANSFERS)
        append_report_df = ingest.append_transfer_batches(spark, awkward, str(tmp_path))
        assert_matches_sql(append_report_df, awkward, plain_sql.APPEND_TRANSFER_BATCHES)
    assert not list(tmp_path.rglob("_SUCCESS"))


def test_upserts_are_order_independent(spark, awkward, feed_in_pieces, tmp_path):
    for data_dir in feed_in_pieces:
        merged_df = ingest.upsert_transfers(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(merged_df, awkward, plain_sql.UPSERT_TRANSFERS)
    null_key_df = spark.read.parquet(
        str(tmp_path / "out/keyless_updates.parquet")
    ).select("update_id")
    assert_matches_sql(
        null_key_df,
        awkward,
        "SELECT update_id FROM transfer_updates WHERE transaction_id IS NULL",
    )


def test_incremental_velocity_refresh_matches_full_rebuild(
    spark, awkward, feed_in_pieces, tmp_path
):
    for data_dir in feed_in_pieces:
        features.refresh_velocity_after_updates(spark, data_dir, str(tmp_path / "out"))
    path = str(tmp_path / "out/velocity")
    stored_df = KeyedTable(
        spark,
        path,
        spark.read.parquet(f"{path}/snapshot=0").schema,
        ("transaction_id",),
    ).read()
    rebuild_sql = f"""{MERGED_TABLES}
        SELECT transaction_id, update_id, user_id, t AS created_epoch, send_amount,
               {prior_transfers("count(*)", "user_id", 43200, "merged")} AS txns_prior_12h,
               {prior_transfers("sum(p.send_amount)", "user_id", 43200, "merged")} AS amount_sent_prior_12h
        FROM merged x"""
    assert_matches_sql(stored_df, awkward, rebuild_sql)
    assert features.refresh_velocity_after_updates(
        spark, awkward, str(tmp_path / "out")
    ).isEmpty()


def test_only_affected_date_partitions_are_rewritten(spark, tmp_path):
    def make_transfer(key, day):
        return {
            "transaction_id": key,
            "created_ts": day and f"2026-01-0{day} 10:00:00",
            "send_amount": 1.0,
        }

    transfers = [
        make_transfer("stays", 1),
        make_transfer("moves", 2),
        make_transfer("undated", None),
        make_transfer("neighbour", 3),
    ]
    updates = [
        {"update_id": i, **make_transfer(key, 3)}
        for i, key in enumerate(["moves", "undated"])
    ]
    output_dir = tmp_path / "out"
    ingest.rewrite_changed_days(
        spark, write_tables(tmp_path / "before", transfers=transfers), str(output_dir)
    )
    unchanged_files = list_data_files(
        output_dir / "transfers_by_date.parquet/created_date=2026-01-01"
    )

    data_dir = write_tables(
        tmp_path / "after", transfers=transfers, transfer_updates=updates
    )
    assert_same_rows(
        ingest.rewrite_changed_days(spark, data_dir, str(output_dir)).collect(),
        [
            ("2026-01-01", 1, 1, 1.0, False),
            ("2026-01-02", 1, 0, None, True),
            ("2026-01-03", 1, 3, 3.0, True),
            (None, 1, 0, None, True),
        ],
    )
    rerun_df = ingest.rewrite_changed_days(spark, data_dir, str(output_dir))
    assert_same_rows(
        rerun_df.collect(),
        [("2026-01-01", 1, 1, 1.0, False), ("2026-01-03", 3, 3, 3.0, True)],
    )
    assert unchanged_files and unchanged_files < list_data_files(output_dir)


def test_interrupted_partition_swap_recovers_without_data_loss(
    spark, tmp_path, monkeypatch
):
    transfers = [
        {"transaction_id": key, "created_ts": "2026-01-01 10:00:00", "send_amount": 1.0}
        for key in "ABC"
    ]
    update = {**transfers[0], "update_id": 1, "send_amount": 5.0}
    data_dir = write_tables(
        tmp_path / "data", transfers=transfers, transfer_updates=[update]
    )

    def delete_old_files_and_fail(*_):
        for file in list_data_files(tmp_path / "transfers_by_date.parquet"):
            file.unlink()
        raise OSError("the application stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(sinks, "replace_partitions", delete_old_files_and_fail)
        ingest.rewrite_changed_days(spark, data_dir, str(tmp_path))
    report_df = ingest.rewrite_changed_days(spark, data_dir, str(tmp_path))
    assert_same_rows(report_df.collect(), [("2026-01-01", 3, 3, 7.0, True)])


def test_backfill_overwrites_only_requested_dates_with_range_independent_values(
    spark, awkward, tmp_path
):
    def run_backfill(first_day, last_day):
        features.backfill_features(
            spark, awkward, str(tmp_path), first_day=first_day, last_day=last_day
        )
        return spark.read.parquet(str(tmp_path / "history_features.parquet")).collect()

    full_range_rows = run_backfill(date(2026, 2, 28), date(2026, 3, 1))
    february_files = list_data_files(
        tmp_path / "history_features.parquet/created_date=2026-02-28"
    )
    assert_same_rows(run_backfill(date(2026, 3, 1), date(2026, 3, 1)), full_range_rows)
    assert february_files and february_files < list_data_files(tmp_path)


def test_future_events_do_not_leak_into_features(spark, awkward, tmp_path):
    tables = awkward_data.tables()
    for table_name, timestamp_col in (
        ("transfers", "created_ts"),
        ("login_events", "login_ts"),
    ):
        tables[table_name] = [
            row
            for row in tables[table_name]
            if (row[timestamp_col] or "") < "2026-03-02"
        ]
    pre_cutoff_rows = features.fraud_feature_view(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    assert pre_cutoff_rows and set(pre_cutoff_rows) < set(
        features.fraud_feature_view(spark, awkward).collect()
    )


def test_snapshots_for_other_cutoffs_are_preserved(spark, awkward, tmp_path):
    for month in (3, 6, 6):
        profiles_df = features.user_profile_snapshot(
            spark, awkward, str(tmp_path), cutoff=date(2026, month, 1)
        )
    assert (
        spark.read.parquet(str(tmp_path / "user_profiles.parquet")).count()
        == 2 * profiles_df.count()
    )


def test_rerun_does_not_queue_duplicate_alerts(spark, awkward, tmp_path):
    expected = alerts.daily_rule_alert_queue(spark, awkward, str(tmp_path)).collect()
    assert_same_rows(
        alerts.daily_rule_alert_queue(spark, awkward, str(tmp_path)).collect(), expected
    )


def test_union_of_clean_and_quarantined_transfers_matches_input(
    spark, awkward, tmp_path
):
    quality.quarantine_bad_transfers(spark, awkward, str(tmp_path))
    path = tmp_path / "screened_transfers.parquet"
    clean_df, quarantined_df = (
        spark.read.parquet(f"{path}/outcome={outcome}")
        for outcome in ("clean", "quarantined")
    )
    assert_matches_sql(
        clean_df.union(quarantined_df).select(*TRANSFERS.columns),
        awkward,
        "FROM transfers",
    )


@pytest.mark.parametrize(
    "job", [quality.quarantine_bad_transfers, features.fraud_feature_view]
)
def test_duplicate_account_raises_instead_of_causing_join_fanout(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path,
        users=[{"user_id": "U"}] * 2,
        transfers=[{"transaction_id": "T", "user_id": "U"}],
    )
    with pytest.raises(DataError, match="repeated"):
        job(spark, data_dir)
