"""Test CSV parsing against Python's ``csv`` module and with round trips. The malformed records are synthetic."""

import csv
import io
import re
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from riskframe.errors import LoadError
from riskframe.plans import ingest
from riskframe.schemas import PAYMENT_TABLES, TRANSFERS
from riskframe.sources.csv import read_csv, read_records
from tests.support import (
    assert_same_rows,
    read_rows,
    get_sample_data_path,
    settings,
    write_tables,
)

NUMERIC_COLUMNS = ("send_amount", "receive_amount", "fx_rate", "fee_amount")


def export_csv_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the payment tables as CSV, with reversed column order and an extra column that is not in any schema."""
    output_dir.mkdir()
    for table in PAYMENT_TABLES:
        with open(
            output_dir / f"{table.name}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(file, ["memo", *reversed(table.columns)])
            writer.writeheader()
            writer.writerows(tables.get(table.name, []))
    return str(output_dir)


def test_read_csv_resolves_columns_by_name(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text("year,country\n1990.0,NA\nNaN,n/a\n")
    people_df = read_csv(
        spark,
        str(path),
        StructType.fromDDL("country string, year int"),
        na_values=["n/a"],
    )
    assert_same_rows(people_df.collect(), [("NA", 1990), (None, None)])
    with pytest.raises(LoadError, match="lacks the columns name"):
        read_csv(spark, str(path), StructType.fromDDL("name string"))
    with pytest.raises(Exception, match="unreadable country"):
        read_csv(spark, str(path), StructType.fromDDL("country int")).collect()


def test_read_csv_handles_mixed_column_order_and_line_endings(spark, tmp_path):
    files = {
        "1.csv": b"a,b\n1,x\r\n2,\r\n3,y\n",
        "2 [50%].csv": b"b,a\r\nz,4",
        "3.csv": b'b,a\n"\r",5\r\n"v\nw",6\n',
        "4.csv": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows = read_csv(
        spark, str(tmp_path), StructType.fromDDL("a int, b string")
    ).collect()
    assert_same_rows(
        rows, [(1, "x"), (2, None), (3, "y"), (4, "z"), (5, "\r"), (6, "v\nw")]
    )


@pytest.mark.parametrize("content", ["a,b\n1,2,3\n", 'a,b\n1,"\n",3\n'])
def test_read_csv_raises_on_wrong_field_count(spark, tmp_path, content):
    (tmp_path / "1.csv").write_text(content)
    with pytest.raises(Exception, match="MALFORMED|wrong length"):
        read_csv(
            spark, str(tmp_path), StructType.fromDDL("a string, b string")
        ).collect()


def test_read_csv_splits_large_file_across_partitions(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        "a,b\n" + "".join(f'{n},"x,""y"""\n' for n in range(2000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        df = read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b string"))
        assert df.select(spark_partition_id()).distinct().count() > 4
        assert_same_rows(df.collect(), [(n, 'x,"y"') for n in range(2000)])


def test_read_records_handles_split_boundaries_inside_quoted_fields(spark, tmp_path):
    rng = Random(8)

    def make_field():
        text = "".join(
            rng.choices(
                ["a", "é", ",", '"', '"', "\n", "\n", "\r\n"],
                k=rng.choice([0, 2, 5, 200]),
            )
        )
        return rng.choice(['"' + text.replace('"', '""') + '"', '5" disk', ""])

    content = "\na,b\n" + "".join(
        f"{make_field()},{make_field()}" + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(150)
    )
    (tmp_path / "1.csv").write_bytes(content.encode("latin-1"))
    expected = [
        fields for fields in csv.reader(io.StringIO(content, newline="")) if fields
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 170}):
        df = read_records(spark, [str(tmp_path)], ["a", "b"], "ISO-8859-1").fillna("")
    assert_same_rows(
        df.select("record_no", "a", "b").collect(),
        [(n, *row) for n, row in enumerate(expected)][1:],
    )


def is_valid_timestamp(text):
    try:
        return bool(
            re.fullmatch(r".{10}[ T][0-9:.]+", text) and datetime.fromisoformat(text)
        )
    except ValueError:
        return False


def build_expected_transfer(header, fields):
    record = {name: value or None for name, value in zip(header, fields, strict=False)}
    numbers = {
        name: record[name]
        for name in NUMERIC_COLUMNS
        if record.get(name) not in (None, "NaN")
    }
    violations = {
        "shape": len(fields) != len(header),
        "key": record.get("transaction_id") is None,
        "time": record.get("created_ts")
        and not is_valid_timestamp(record["created_ts"]),
        "number": not all(
            re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) for text in numbers.values()
        ),
    }
    error = next((name for name, failed in violations.items() if failed), None)
    record = (
        {}
        if error
        else record
        | dict.fromkeys(NUMERIC_COLUMNS)
        | {name: float(text) for name, text in numbers.items()}
    )
    return error, *map(record.get, TRANSFERS.columns)


def test_read_transfer_files_parses_valid_records_and_quarantines_malformed(
    spark, tmp_path
):
    malformed_files = [
        'memo,send_amount,"transaction_id",status\r\n"a,""b""",NaN, T1 ,""\r\n\r\n,1e3,T2,\r\n,1,,\r\n \r\n,1,T3,x,y',
        'transaction_id,created_ts,status\nT4,2026-02-30 00:00:00,\nT5,,5" disk\nT5,,5" disk\n#6,,""""\n',
        "transaction_id,created_ts\nT7,2026-03-14\nT8,2026-03-14 09:30:5Z\n",
        "transaction_id\n",
        "",
    ]
    files = read_rows(get_sample_data_path("sf0.01"), "transfer_files")
    files += [
        {"file_id": -n, "content": content}
        for n, content in enumerate(malformed_files, start=1)
    ]
    expected = []
    for file in files:
        lines = [
            fields
            for fields in csv.reader(re.split("\r?\n", file["content"]))
            if fields
        ]
        expected += [
            (file["file_id"], *build_expected_transfer(lines[0], fields))
            for fields in lines[1:]
        ]

    result_df = ingest.read_transfer_files(
        spark, write_tables(tmp_path, transfer_files=files), str(tmp_path / "out")
    )
    assert_same_rows(result_df.collect(), expected)
    rejected_df = spark.read.parquet(
        str(tmp_path / "out/transfer_records.parquet/outcome=refused")
    ).filter("file_id = -1")
    expected_rejected = [
        ("number", ",1e3,T2,"),
        ("key", ",1,,"),
        ("shape", " "),
        ("shape", ",1,T3,x,y"),
    ]
    assert_same_rows(
        rejected_df.select("problem", "raw_line").collect(), expected_rejected
    )


def test_read_message_files_matches_python_csv_reader(spark, tmp_path):
    long_field = '"' + '"",\n' * 50_000 + '"'
    edge_cases = [
        'v1,v2,,,\r\nspam,"say ""hi"", £5\r\n\r\nbye\\",,,\n,,,,\r\n\r\nSpam, a\x85b ,"x\ny",,\nham\nham,""',
        f'v2,v1\n{long_field},spam\n5" disk,ham\n',
        "v1,v2,,,",
    ]
    files = read_rows(get_sample_data_path("sf0.01"), "sms_files")
    files += [
        {"file_id": -n, "content": content.encode("latin-1")}
        for n, content in enumerate(edge_cases, start=1)
    ]
    csv.field_size_limit(len(long_field))
    expected = [
        (file["file_id"], record["v1"] == "spam", record["v2"] or None)
        for file in files
        for record in csv.DictReader(
            io.StringIO(file["content"].decode("latin-1"), newline="")
        )
    ]
    assert_same_rows(
        ingest.read_message_files(
            spark, write_tables(tmp_path, sms_files=files)
        ).collect(),
        expected,
    )


def test_load_message_exports_assigns_sequential_ids(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/a.csv").write_bytes(
        'v1,v2,,,\nspam,"£5,\nnow",,,\nham,ok,,,\n'.encode("latin-1")
    )
    (tmp_path / "csv/b.csv").write_bytes(b"v2,v1\r\nok,ham")
    ingest.load_message_exports(spark, str(tmp_path / "csv"), str(tmp_path))
    actual = [row.values() for row in read_rows(str(tmp_path), "sms_messages")]
    assert_same_rows(
        actual, [(1, "spam", "£5,\nnow"), (2, "ham", "ok"), (3, "ham", "ok")]
    )
