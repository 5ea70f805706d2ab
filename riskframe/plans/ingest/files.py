"""Jobs that ingest raw CSV files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import NumericType

from riskframe.functions.text import binarize_label
from riskframe.functions.times import parse_timestamp
from riskframe.functions.values import any_of
from riskframe.operators.ranking import global_rank
from riskframe.operators.relational import project, repartition_if_small
from riskframe.schemas import SMS_FILES, SMS_MESSAGES, TRANSFER_FILES, TRANSFERS, Table
from riskframe.sources.csv import (
    MESSAGE_COLUMNS,
    MESSAGE_ENCODING,
    MISSING_NUMBER,
    parse_labelled_records,
    read_records,
    parse_records_by_header,
    cast_field,
)
from riskframe.sources.scratch import resolve_output_dir
from riskframe.sources.sinks import replace_table
from riskframe.sources.tables import read_raw, table_path

_PLAIN_NUMBER = rf"\A(?:[+-]?(?:\d+\.?\d*|\.\d+)|{MISSING_NUMBER})\z"


def validate_records(files: DataFrame, table: Table) -> DataFrame:
    """Parse ``(file_id, content)`` rows into typed records, setting ``problem`` to the first failed check.

    The checks, in order, are ``shape`` (field count differs from the header), ``key``, ``time`` and
    ``number``. Rejected records keep only ``file_id``, ``problem`` and ``raw_line``.
    """
    numeric_cols = [
        F.col(field.name)
        for field in table.schema
        if isinstance(field.dataType, NumericType)
    ]
    rejection_reason = (
        when(~F.col("well_formed"), "shape")
        .when(F.col(table.key).isNull(), "key")
        .when(
            F.col(table.time).isNotNull()
            & parse_timestamp(table.time, bare_date=False).isNull(),
            "time",
        )
        .when(any_of(*[~col.rlike(_PLAIN_NUMBER) for col in numeric_cols]), "number")
    )
    is_valid = F.col("problem").isNull()
    return (
        parse_records_by_header(files, table.columns, multi_line=False)
        .withColumn("problem", rejection_reason)
        .select(
            "file_id",
            "problem",
            *[
                when(is_valid, cast_field(field)).alias(field.name)
                for field in table.schema
            ],
            when(~is_valid, F.col("raw_line")).alias("raw_line"),
        )
    )


def read_transfer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw transfer files using their headers and quarantine invalid records.

    A single pass writes typed records to ``outcome=accepted`` and quarantined records to ``outcome=refused``.
    """
    records = validate_records(
        repartition_if_small(read_raw(spark, data_dir, TRANSFER_FILES), "file_id"),
        TRANSFERS,
    )
    outcome = when(F.col("problem").isNull(), "accepted").otherwise("refused")
    path = table_path(resolve_output_dir(spark, output_dir), "transfer_records")
    return replace_table(
        records.withColumn("outcome", outcome), path, "outcome"
    ).frame.drop("outcome", "raw_line")


def read_message_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoding: str = MESSAGE_ENCODING,
) -> DataFrame:
    """Load labelled message files into a table, preserving quotes, accents and line breaks."""
    records = parse_labelled_records(
        repartition_if_small(read_raw(spark, data_dir, SMS_FILES), "file_id"), encoding
    )
    messages = project(
        records, {"file_id": "file_id", "spam": binarize_label("v1"), "text": "v2"}
    )
    return replace_table(
        messages, table_path(resolve_output_dir(spark, output_dir), "file_messages")
    ).frame


def load_message_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoding: str = MESSAGE_ENCODING,
) -> DataFrame:
    """Load the labelled message CSV files in ``data_dir`` into the training table for the spam jobs.

    Files may be of any size. They contain no IDs, so ``message_id`` is assigned in file and record order.
    """
    records = read_records(spark, [data_dir], MESSAGE_COLUMNS, encoding).drop(
        "raw_line"
    )
    messages = global_rank(records, ["file_id", "record_no"], "message_id").select(
        *SMS_MESSAGES.columns
    )
    return replace_table(
        messages, table_path(resolve_output_dir(spark, output_dir), SMS_MESSAGES.name)
    ).frame
