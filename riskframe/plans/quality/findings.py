"""Jobs that list the violations counted by the validation suite, for root cause analysis."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, lit, lower, try_divide, when

from riskframe.functions.times import DAY, date_string, period_start
from riskframe.operators import checks
from riskframe.operators.median import exact_median
from riskframe.operators.relational import alias_columns, union_by_name
from riskframe.plans.quality import rules
from riskframe.schemas import (
    ALLOWED_VALUES,
    LOGIN_EVENTS,
    PAYMENT_TABLES,
    TRANSFERS,
    USERS,
    Table,
)
from riskframe.sources.scratch import Staged, materialize
from riskframe.sources.tables import (
    read_payment_tables,
    read_raw,
    read_table,
    with_derived_columns,
)

_TRIM_CHARS = " \u00a0"


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned sender and recipient keys in transfers and logins, with their first and last seen times."""
    dfs_by_table = read_payment_tables(spark, data_dir).by_table()

    def find_orphans(relationship: rules.Relationship) -> DataFrame:
        time_bounds = F.min(relationship.child.epoch).alias("first_epoch"), F.max(
            relationship.child.epoch
        ).alias("last_epoch")
        orphans = relationship.missing_keys(
            dfs_by_table, *time_bounds
        ).withColumnRenamed(relationship.parent.key, "missing_id")
        return orphans.select(lit(relationship.name).alias("relationship"), "*")

    return union_by_name(map(find_orphans, rules.RELATIONSHIPS))


def time_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records that predate the account they reference, with the difference in whole seconds."""
    dfs_by_table = read_payment_tables(spark, data_dir).by_table()

    def format_violations(
        check_name: str, df: DataFrame, table: Table, account_table: Table
    ) -> DataFrame:
        id_cols = {
            "check_name": lit(check_name),
            "row_id": table.key,
            "account_id": account_table.key,
        }
        return df.select(*alias_columns(id_cols), "seconds_early")

    user_violations = (
        dfs_by_table[USERS]
        .withColumn("seconds_early", rules.seconds_verified_early())
        .dropna(subset="seconds_early")
    )
    relationships = [rel for rel in rules.RELATIONSHIPS if rel.order_check]
    child_violations = [
        format_violations(
            rel.order_check, rel.early_children(dfs_by_table), rel.child, rel.parent
        )
        for rel in relationships
    ]
    return union_by_name(
        [
            format_violations(rules.VERIFICATION_CHECK, user_violations, USERS, USERS),
            *child_violations,
        ]
    )


def unexpected_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values not in ``allowed_values`` and suggest a match that differs only in case or surrounding spaces."""
    allowed_df = read_raw(spark, data_dir, ALLOWED_VALUES)
    schema_cols = [
        table.qualified(column) for table in PAYMENT_TABLES for column in table.columns
    ]
    column_names_df = (
        allowed_df.filter(col("column_name").isin(schema_cols))
        .select("column_name")
        .distinct()
    )
    constrained_cols = {row.column_name for row in column_names_df.collect()}

    def compute_frequencies(table: Table) -> DataFrame:
        df = read_raw(spark, data_dir, table)
        columns = {table.qualified(column): column for column in table.columns}
        cols_to_check = {
            name: column for name, column in columns.items() if name in constrained_cols
        }
        # If there are no columns to check, limit(0) skips the scan but preserves the result schema.
        counts = checks.value_frequencies(
            df if cols_to_check else df.limit(0), cols_to_check or columns
        )
        share = col("n_rows") / checks.row_count(df).scalar()
        return counts.withColumnRenamed("n", "n_rows").withColumn("row_share", share)

    suggestions = allowed_df.groupBy(
        "column_name", _normalize_text("allowed_value").alias("_loose")
    )
    return (
        union_by_name(map(compute_frequencies, PAYMENT_TABLES))
        .filter(col("value").isNotNull())
        .join(
            allowed_df.withColumnRenamed("allowed_value", "value"),
            ["column_name", "value"],
            "left_anti",
        )
        .withColumn("_loose", _normalize_text("value"))
        .join(
            suggestions.agg(F.min("allowed_value").alias("suggestion")),
            ["column_name", "_loose"],
            "left",
        )
        .drop("_loose")
    )


def _normalize_text(column: str) -> Column:
    return lower(btrim(column, lit(_TRIM_CHARS)))


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily row counts, duplicates, nulls and unknown users to show when a feed's quality degraded.

    ``rows_vs_prior_week`` is the ratio of a day's row count to the mean of the previous seven calendar days.
    """
    users = read_raw(spark, data_dir, USERS)
    daily_df = union_by_name(
        _daily_counts(read_raw(spark, data_dir, table), table, users)
        for table in (TRANSFERS, LOGIN_EVENTS)
    )
    prior_week_window = (
        Window.partitionBy("table_name").orderBy("_day").rangeBetween(-7 * DAY, -DAY)
    )
    volume_ratio = try_divide("n_rows", F.sum("n_rows").over(prior_week_window) / 7)
    return daily_df.withColumn(
        "rows_vs_prior_week", when(col("_day").isNotNull(), volume_ratio)
    ).drop("_day")


def _daily_counts(raw_df: DataFrame, table: Table, users: DataFrame) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        with_derived_columns(_count_row_occurrences(raw_df, table), table)
        .join(users.select("user_id", lit(True).alias("_known")), "user_id", "left")
        .withColumn("_day", period_start(table.epoch, DAY))
        .groupBy("_day")
        .agg(
            lit(table.name).alias("table_name"),
            date_string("_day").alias("event_date"),
            F.sum("count").alias("n_rows"),
            F.sum(col("count") - 1).alias("n_repeats"),
            count_rows_where(col("_known").isNull()).alias("n_unknown_user"),
            count_rows_where(col("device_id").isNull()).alias("n_no_device"),
            count_rows_where(col("ip_address").isNull()).alias("n_no_address"),
        )
    )


def _count_row_occurrences(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return distinct rows with a ``count``. In keyed tables, only duplicate-key rows are grouped by all columns."""
    if not table.key:
        return raw_df.groupBy(*table.columns).count()
    duplicate_keys = Staged(
        checks.find_duplicate_keys(raw_df, table.key).select(
            col(table.key).alias("_key")
        )
    )
    unit_count_df = raw_df.withColumn("count", lit(1).cast("long"))
    if not duplicate_keys.rows:
        return unit_count_df
    join_condition = col(table.key).eqNullSafe(col("_key"))
    duplicate_counts = (
        raw_df.join(duplicate_keys.frame, join_condition, "left_semi")
        .groupBy(*table.columns)
        .count()
    )
    return unit_count_df.join(
        duplicate_keys.frame, join_condition, "left_anti"
    ).unionByName(duplicate_counts)


def fx_rate_outliers(
    spark: SparkSession, data_dir: str, *, low: float = 0.9, high: float = 1.1
) -> DataFrame:
    """Find positive exchange rates that are far from the exact median for their day and currency pair."""
    group_cols = ["created_date", "send_currency", "receive_currency"]
    positive_rate_df = read_table(spark, data_dir, TRANSFERS).filter(col("fx_rate") > 0)
    medians = materialize(
        exact_median(positive_rate_df, group_cols, "fx_rate", "median_rate")
    )
    return (
        positive_rate_df.join(medians, group_cols)
        .select("transaction_id", "fx_rate", "median_rate")
        .withColumn("rate_ratio", col("fx_rate") / col("median_rate"))
        .filter(~col("rate_ratio").between(low, high))
    )
