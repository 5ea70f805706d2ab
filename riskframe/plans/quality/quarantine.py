"""Quarantine transfers that violate data quality rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size, when

from riskframe.errors import DataError
from riskframe.functions.times import parse_timestamp
from riskframe.functions.values import any_of, matching_condition_names
from riskframe.operators.relational import project
from riskframe.plans.quality import rules
from riskframe.schemas import RECIPIENTS, TRANSFERS, USERS, Table
from riskframe.sources.scratch import resolve_output_dir
from riskframe.sources.sinks import replace_table
from riskframe.sources.tables import read_raw, table_path


def with_rule_violations(
    transfers: DataFrame, users: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Add ``reasons``, each transfer's violated rules in alphabetical order, and their count, ``n_reasons``."""

    def build_account_lookup(df: DataFrame, table: Table) -> DataFrame:
        lookup_columns = {
            f"_in_{table.name}": lit(True),
            f"_{table.name}_since": parse_timestamp(table.time),
        }
        return project(df, {table.key: table.key, **lookup_columns})

    violated_rules = matching_condition_names(
        {
            "before_recipient": col("_created") < col("_recipients_since"),
            "before_signup": col("_created") < col("_users_since"),
            "missing_value": any_of(
                *[col(name).isNull() for name in rules.REQUIRED_COLUMNS[TRANSFERS]]
            ),
            "out_of_range": any_of(*rules.amount_violations().values()),
            "status_conflict": any_of(*rules.status_violations().values()),
            "unknown_recipient": col("_in_recipients").isNull(),
            "unknown_user": col("_in_users").isNull(),
        }
    )
    return (
        transfers.withColumn("_created", parse_timestamp("created_ts"))
        .join(build_account_lookup(users, USERS), "user_id", "left")
        .join(build_account_lookup(recipients, RECIPIENTS), "recipient_id", "left")
        .withColumn("_broken", violated_rules)
        .select(
            *transfers.columns,
            array_join("_broken", ",").alias("reasons"),
            size("_broken").alias("n_reasons"),
        )
    )


def quarantine_bad_transfers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write transfers partitioned by validation outcome and return each quarantined transfer's violations.

    Full rows are written to ``outcome=clean`` and ``outcome=quarantined`` in a single pass.
    """
    transfers, users, recipients = (
        read_raw(spark, data_dir, table) for table in (TRANSFERS, USERS, RECIPIENTS)
    )
    outcome = when(col("n_reasons") > 0, "quarantined").otherwise("clean")
    screened_df = with_rule_violations(transfers, users, recipients).withColumn(
        "outcome", outcome
    )
    write_result = replace_table(
        screened_df,
        table_path(resolve_output_dir(spark, output_dir), "screened_transfers"),
        "outcome",
    )
    if write_result.rows != (expected_count := transfers.count()):
        raise DataError(
            f"{expected_count} transfers became {write_result.rows} rows; an account id must be repeated"
        )
    return write_result.frame.filter(col("outcome") == "quarantined").select(
        "transaction_id", "reasons", "n_reasons"
    )
