"""Aggregate the fraud verdict log into one label per transfer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, timestamp_seconds

from riskframe.functions.times import to_epoch_seconds
from riskframe.operators.relational import union_by_name
from riskframe.operators.skew import repartition_by_size
from riskframe.schemas import FRAUD_LABELS
from riskframe.sources.tables import read_raw


def build_labels(verdicts: DataFrame, cutoff: date | None = None) -> DataFrame:
    """``(transaction_id, is_fraud)``: fraud if any verdict says so. Undecided transfers get no row.

    With ``known_before``, only the verdicts given before that day began are used.
    """
    valid_verdicts = verdicts.filter(
        col("transaction_id").isNotNull() & col("is_fraud").isNotNull()
    )
    if cutoff is not None:
        valid_verdicts = valid_verdicts.filter(
            col("labelled_at") < timestamp_seconds(lit(to_epoch_seconds(cutoff)))
        )
    return valid_verdicts.groupBy("transaction_id").agg(
        bool_or("is_fraud").alias("is_fraud")
    )


def with_labels(
    transfers: DataFrame, verdicts: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Inner join transfers to ``is_fraud`` from :func:`build_labels`. Counts both inputs to size the join."""
    n_rows = union_by_name(
        side.select("transaction_id") for side in (transfers, verdicts)
    ).count()
    transfers, verdicts = (
        repartition_by_size(side, "transaction_id", n_rows)
        for side in (transfers, verdicts)
    )
    return transfers.join(build_labels(verdicts, cutoff), "transaction_id")


def read_labels(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    return build_labels(read_raw(spark, data_dir, FRAUD_LABELS), cutoff)
