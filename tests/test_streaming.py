"""Streaming jobs end with the batch answer, however rows arrive and wherever a job stops."""

import os
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from riskframe import streaming
from riskframe.operators.lexicon import BROADCAST_BYTES_CONFIG_KEY
from riskframe.schemas import (
    LOGIN_EVENTS,
    SMS_INBOX,
    SMS_MESSAGES,
    TRANSFER_UPDATES,
    TRANSFERS,
)
from riskframe.sources.keyed import KeyedTable
from riskframe.streaming import plain_sql, runtime
from riskframe.streaming.runtime import Pace
from tests import awkward_data
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_sample_data_path,
    settings,
    write_rows,
    write_tables,
)

STREAMING_TABLES = (TRANSFERS, LOGIN_EVENTS, TRANSFER_UPDATES, SMS_INBOX, SMS_MESSAGES)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def delete_last_commit(output: Path) -> None:
    """Leave the checkpoints as a crash would that came after a batch's output but before its commit."""
    for commits in output.glob("checkpoints/*/commits"):
        last = max(int(path.name) for path in commits.glob("[0-9]*"))
        (commits / str(last)).unlink()
        (commits / f".{last}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", streaming.__all__)
def test_shuffled_arrivals_and_a_crash_give_the_batch_answer(spark, tmp_path, name):
    job = getattr(streaming, name)
    data = tmp_path / "data"
    output = tmp_path / "output"
    rows = {
        table: Random(7).sample(found, len(found))
        for table, found in awkward_data.tables().items()
    }
    # Routing needs its model's training messages to be there from the start.
    arriving = [
        table
        for table in STREAMING_TABLES
        if not (name == "stream_route_inbox" and table is SMS_MESSAGES)
    ]

    write_tables(
        data, **{**rows, **{table.name: rows[table.name][::3] for table in arriving}}
    )
    for table in arriving:
        write_rows(data, table, rows[table.name][1::3], part=1)
    job(spark, str(data), str(output), pace=Pace(files_per_batch=1))

    delete_last_commit(output)
    for table in arriving:
        write_rows(data, table, rows[table.name][2::3], part=2)
    assert_matches_sql(
        job(spark, str(data), str(output)), str(data), getattr(plain_sql, name.upper())
    )


def test_a_table_that_is_a_single_file_streams_too(spark):
    data_dir = get_sample_data_path("sf0.001")
    assert_matches_sql(
        streaming.stream_load_logins(spark, data_dir),
        data_dir,
        plain_sql.STREAM_LOAD_LOGINS,
    )


def test_a_file_with_an_old_modification_time_is_not_skipped(spark, tmp_path):
    data = write_tables(tmp_path / "data", login_events=[{"user_id": "U"}])
    output = str(tmp_path / "out")
    streaming.stream_load_logins(spark, data, output)
    write_rows(Path(data), LOGIN_EVENTS, [{"user_id": "U"}], part=1)
    os.utime(f"{data}/login_events.parquet/1.parquet", (10**9, 10**9))
    assert streaming.stream_load_logins(spark, data, output).count() == 2


def test_a_late_login_bridges_two_stored_sessions(spark, tmp_path):
    def login(minute: int, success: int) -> dict:
        return {
            "user_id": "U",
            "device_id": "d",
            "login_ts": f"1970-01-01 00:{minute}:00",
            "login_success": success,
        }

    data = write_tables(tmp_path / "data", login_events=[login(10, 0), login(50, 1)])
    output = str(tmp_path / "out")
    assert streaming.stream_login_sessions(spark, data, output).count() == 2

    write_rows(Path(data), LOGIN_EVENTS, [login(30, 1)], part=1)
    sessions = streaming.stream_login_sessions(spark, data, output)
    assert_same_rows(sessions.collect(), [("U", "d", 600, 3000, 3, 1, 1800)])


@pytest.mark.parametrize(
    "job", [streaming.stream_login_sessions, streaming.stream_recipient_senders]
)
def test_a_one_row_batch_reads_only_its_part_of_the_stored_table(
    spark, tmp_path, monkeypatch, job
):
    def event(n: int) -> dict:
        time = f"2026-{n % 12 + 1:02}-13 12:00:00"
        accounts = {"user_id": f"U{n}", "recipient_id": f"R{n % 12}", "device_id": "d"}
        return {**accounts, "login_ts": time, "created_ts": time}

    events = list(map(event, range(60)))
    data = write_tables(tmp_path / "data", login_events=events, transfers=events)
    output = str(tmp_path / "out")
    job(spark, data, output)
    for table in (LOGIN_EVENTS, TRANSFERS):
        write_rows(Path(data), table, [event(60)], part=1)

    opened, read = [], KeyedTable.read

    def watched(table, *args, **options):
        rows = read(table, *args, **options)
        opened.extend(rows.inputFiles() if spark.streams.active else [])
        return rows

    monkeypatch.setattr(KeyedTable, "read", watched)
    assert_matches_sql(
        job(spark, data, output), data, getattr(plain_sql, job.__name__.upper())
    )
    assert len(list(Path(output).glob("*/snapshot=0/part=*"))) >= 8
    assert len({Path(file).parent.name for file in opened}) == 1


def test_a_late_login_finds_a_session_that_began_weeks_earlier(spark, tmp_path):
    def login(day: int) -> dict:
        return {
            "user_id": "U",
            "device_id": "d",
            "login_ts": f"1970-01-{day:02} 00:00:00",
        }

    data = write_tables(tmp_path / "data", login_events=map(login, range(1, 31)))
    streaming.stream_login_sessions(spark, data, str(tmp_path), gap=86_400)
    write_rows(Path(data), LOGIN_EVENTS, [login(31)], part=1)
    sessions = streaming.stream_login_sessions(spark, data, str(tmp_path), gap=86_400)
    assert_same_rows(sessions.collect(), [("U", "d", 0, 30 * 86_400, 31, 0, None)])


def test_routing_needs_no_more_scratch_space_for_more_batches(spark, tmp_path):
    shared = Path(spark.conf.get("spark.checkpoint.dir"))
    tables = awkward_data.tables()
    data = write_tables(tmp_path / "data", sms_messages=tables["sms_messages"])
    output = str(tmp_path / "out")
    streaming.stream_route_inbox(spark, data, output)
    for part in range(1, 4):
        write_rows(Path(data), SMS_INBOX, tables["sms_inbox"][part::3], part)
    before = len(list(shared.iterdir()))
    with settings(spark, {BROADCAST_BYTES_CONFIG_KEY: 100}):
        streaming.stream_route_inbox(spark, data, output, pace=Pace(files_per_batch=1))
    assert len(list(shared.iterdir())) == before + 1


def test_a_late_failure_flags_a_transfer_stored_in_the_next_week(spark, tmp_path):
    transfer = {
        "transaction_id": "T",
        "user_id": "U",
        "created_ts": "1970-01-08 00:59:59",
    }
    data = write_tables(tmp_path / "data", transfers=[transfer])
    output = str(tmp_path / "out")
    assert streaming.stream_failed_login_matches(spark, data, output).isEmpty()

    failure = {"user_id": "U", "login_ts": "1970-01-07 23:59:59", "login_success": 0}
    write_rows(Path(data), LOGIN_EVENTS, [failure], part=1)
    assert_same_rows(
        streaming.stream_failed_login_matches(spark, data, output).collect(),
        [("T", "U", 1, 604799)],
    )


def test_feed_rows_without_a_key_are_quarantined(spark, awkward, tmp_path):
    streaming.stream_upsert_transfers(spark, awkward, str(tmp_path))
    keyless = [
        row
        for row in awkward_data.tables()["transfer_updates"]
        if row["transaction_id"] is None
    ]
    stored = spark.read.parquet(str(tmp_path / "keyless_feed_rows.parquet"))
    assert_same_rows(
        stored.select("update_id").collect(), [(row["update_id"],) for row in keyless]
    )


def test_state_is_kept_on_disk_without_changing_the_session(spark, awkward, tmp_path):
    before = spark.conf.getAll
    streaming.stream_failed_login_windows(spark, awkward, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoints/failed_login_windows/offsets/0").read_text()
    )
    assert spark.conf.getAll == before


def test_one_failing_query_stops_the_others(spark, awkward, tmp_path):
    def fail(batch, number):
        raise OSError("the storage is gone")

    pace = Pace(interval="1 second")
    logins = runtime.read_stream(spark, awkward, LOGIN_EVENTS, pace)
    healthy = runtime.build_parquet_writer(
        logins, str(tmp_path / "rows"), str(tmp_path), "healthy"
    )
    with pytest.raises(StreamingQueryException, match="the storage is gone"):
        runtime.run(
            spark,
            pace,
            healthy,
            runtime.build_foreach_batch_writer(logins, fail, str(tmp_path), "failing"),
        )
    assert not spark.streams.active
