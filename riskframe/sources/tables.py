"""Readers for the Parquet tables in a data directory.

A data directory contains one ``<name>.parquet`` per table, either a single file or a directory of files.
Tables written by the load job also store their derived columns, with events laid out by date. Jobs give the
same results on raw and loaded tables, but loaded tables need no parsing and support pruning by date.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.times import (
    date_string,
    to_epoch_seconds,
    epoch_seconds,
    hour_of_day,
)
from riskframe.functions.values import ip_country
from riskframe.schemas import PAYMENT_TABLES, Table
from riskframe.sources.paths import exists

MONTH = "month"
LOADED_MARKER = "_LOADED"


class PaymentTables(NamedTuple):
    """The four tables of the money-transfer service, with their derived columns."""

    users: DataFrame
    recipients: DataFrame
    login_events: DataFrame
    transfers: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return self._asdict()

    def by_table(self) -> dict[Table, DataFrame]:
        return dict(zip(PAYMENT_TABLES, self, strict=True))


def table_path(base_dir: str, table_name: str) -> str:
    return f"{base_dir.rstrip('/')}/{table_name}.parquet"


def with_derived_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add the derived columns that apply to the table: epoch seconds, transfer date and hour, and IP country."""
    if table.time:
        df = df.withColumn(table.epoch, epoch_seconds(table.time))
    if table.time and "transaction_id" in table.columns:
        df = df.withColumns(
            {
                "created_date": date_string(table.epoch),
                "created_hour": hour_of_day(table.epoch),
            }
        )
    if "ip_address" in table.columns:
        df = df.withColumn("ip_country", ip_country("ip_address"))
    return df


def read_raw(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table's declared columns as stored, without derived columns."""
    return (
        spark.read.schema(table.schema)
        .parquet(table_path(data_dir, table.name))
        .drop(MONTH)
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    since: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Read a table with its derived columns, optionally filtered to the date range ``[since, before)``."""
    df = with_derived_columns(read_raw(spark, data_dir, table), table)
    if is_loaded(spark, data_dir, table):
        df = spark.read.schema(df.schema).parquet(table_path(data_dir, table.name))
    return filter_date_range(df, table.epoch, since, before).drop(MONTH)


def is_loaded(spark: SparkSession, data_dir: str, table: Table) -> bool:
    return exists(spark, f"{table_path(data_dir, table.name)}/{LOADED_MARKER}")


def filter_date_range(
    df: DataFrame, epoch_col: str, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Filter to the date range ``[since, before)``, pruning month partitions where present."""
    has_month_col = MONTH in df.columns
    if since:
        df = df.where(col(epoch_col) >= to_epoch_seconds(since))
        df = df.where(col(MONTH) >= int(f"{since:%Y%m}")) if has_month_col else df
    if before:
        df = df.where(col(epoch_col) < to_epoch_seconds(before))
        df = (
            df.where(col(MONTH) <= int(f"{before - timedelta(days=1):%Y%m}"))
            if has_month_col
            else df
        )
    return df


def read_payment_tables(spark: SparkSession, data_dir: str) -> PaymentTables:
    return PaymentTables(
        *(read_table(spark, data_dir, table) for table in PAYMENT_TABLES)
    )


def read_or_empty(
    spark: SparkSession,
    schema: StructType,
    path: str,
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table, or only the given partition directories. Missing paths are treated as empty."""
    reader, paths = spark.read.schema(schema), [path]
    if partitions is not None:
        reader, paths = reader.option("basePath", path), [
            f"{path}/{partition}" for partition in partitions
        ]
    existing_paths = [candidate for candidate in paths if exists(spark, candidate)]
    return (
        reader.parquet(*existing_paths).select(*schema.fieldNames())
        if existing_paths
        else create_empty_df(spark, schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def create_report_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from report rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
