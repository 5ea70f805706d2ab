"""Jobs that run a single section of the data quality suite, avoiding the cost of a full run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from riskframe.operators import checks
from riskframe.plans.quality.rules import AS_OF
from riskframe.plans.quality.validation import validation_report
from riskframe.sources.tables import read_payment_tables


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each payment table."""
    return checks.table_row_counts(read_payment_tables(spark, data_dir).by_name())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column."""
    return _build_report_section(spark, data_dir, "nulls").drop("value")


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each categorical column, including nulls, most frequent first."""
    return _build_report_section(spark, data_dir, "values").orderBy(
        "subject", desc("n"), "value"
    )


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers and logins with a null or unmatched user or recipient foreign key."""
    return _build_report_section(spark, data_dir, "orphans").drop("value")


def range_violations(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count non-positive amounts and rates, negative fees and implausible birth years."""
    return _build_report_section(spark, data_dir, "range", as_of).drop("value")


def status_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed transfers with a decline reason and failed transfers without one."""
    return _build_report_section(spark, data_dir, "status").drop("value")


def _build_report_section(
    spark: SparkSession, data_dir: str, section: str, as_of: date = AS_OF
) -> DataFrame:
    return validation_report(
        read_payment_tables(spark, data_dir), as_of, [section]
    ).drop("section")
