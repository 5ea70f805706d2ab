"""The data quality suite. Each section reports a count ``n`` per ``subject``; violations do not fail the run."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from riskframe.functions.times import parse_timestamp
from riskframe.operators import checks
from riskframe.operators.relational import (
    explode_rows,
    join_aggregate,
    project,
    union_by_name,
)
from riskframe.plans.quality import rules
from riskframe.schemas import TRANSFERS, USERS, Table
from riskframe.sources.tables import PaymentTables, read_payment_tables

SECTIONS = (
    "rows",
    "duplicates",
    "nulls",
    "orphans",
    "values",
    "range",
    "order",
    "status",
)


def validate_payment_tables(
    spark: SparkSession, data_dir: str, *, as_of: date = rules.AS_OF
) -> DataFrame:
    """Run all payment table checks: row counts, duplicates, nulls, orphans, values, ranges, time order and status."""
    return validation_report(read_payment_tables(spark, data_dir), as_of)


def validation_report(
    tables: PaymentTables,
    as_of: date | None = rules.AS_OF,
    sections: Collection[str] = SECTIONS,
) -> DataFrame:
    """Return ``(section, subject, value, n)`` rows for the requested sections. An ``as_of`` of None means today.

    A table's row-level checks share one scan, as do its checks against parent tables.
    """
    if not sections or not set(sections) <= set(SECTIONS):
        raise ValueError(f"sections must be some of {', '.join(SECTIONS)}")
    table_dfs, report_dfs = tables.by_table(), []
    for table, df in table_dfs.items():
        report_rows = [
            _report_row(section, subject, count_if(condition))
            for section, conditions in _row_conditions(table, as_of).items()
            for subject, condition in conditions.items()
            if section in sections
        ]
        if report_rows:
            report_dfs.append(df.select(explode_rows(report_rows)))
        if "duplicates" in sections and table.key:
            duplicate_keys = checks.find_duplicate_keys(df, table.key)
            report_dfs.append(
                project(
                    duplicate_keys,
                    _report_row("duplicates", table.qualified(table.key), F.count("*")),
                )
            )
        if "values" in sections:
            report_dfs.append(_value_counts(df, table))
        relationships = [rel for rel in rules.RELATIONSHIPS if rel.child is table]
        if "order" in sections and any(rel.order_check for rel in relationships):
            report_dfs.append(
                _count_relationship_violations(df, relationships, table_dfs).filter(
                    col("section").isin(list(sections))
                )
            )
        elif "orphans" in sections:
            orphan_count = zeroifnull(F.sum("n_rows"))
            report_dfs += [
                project(
                    rel.missing_keys(table_dfs),
                    _report_row("orphans", rel.name, orphan_count),
                )
                for rel in relationships
            ]
    return union_by_name(report_dfs)


def _count_relationship_violations(
    child_df: DataFrame,
    relationships: list[rules.Relationship],
    table_dfs: Mapping[Table, DataFrame],
) -> DataFrame:
    """Count orphans and rows that predate their parent, using one child scan and one left join per parent."""
    df = child_df.select(
        *[rel.parent.key for rel in relationships],
        parse_timestamp(relationships[0].child.time).alias("_at"),
    )
    report_rows = []
    for rel in relationships:
        join_key = rel.parent.key
        # Aggregate to one row per key so that duplicate parent keys cannot cause join fan-out.
        latest_parent_ts = F.max(parse_timestamp(rel.parent.time))
        parent_df = (
            table_dfs[rel.parent]
            .groupBy(join_key)
            .agg(lit(True).alias("_known"), latest_parent_ts.alias("_since"))
        )
        violation_flags = {
            f"_orphan_{join_key}": col("_known").isNull(),
            f"_early_{join_key}": col("_at") < col("_since"),
        }
        df = (
            join_aggregate(df, parent_df, join_key, "left")
            .withColumns(violation_flags)
            .drop(join_key, "_known", "_since")
        )
        report_rows.append(
            _report_row("orphans", rel.name, count_if(f"_orphan_{join_key}"))
        )
        if rel.order_check:
            report_rows.append(
                _report_row("order", rel.order_check, count_if(f"_early_{join_key}"))
            )
    return df.select(explode_rows(report_rows))


def _row_conditions(table: Table, as_of: date | None) -> dict[str, dict[str, Column]]:
    """Return the row-level conditions to count, keyed by section and subject."""
    conditions = {
        "rows": {table.name: lit(True)},
        "nulls": {
            table.qualified(name): col(name).isNull()
            for name in rules.REQUIRED_COLUMNS[table]
        },
    }
    if table is USERS:
        conditions["range"] = {
            table.qualified("birth_year"): rules.implausible_birth_year(as_of)
        }
        conditions["order"] = {
            rules.VERIFICATION_CHECK: rules.seconds_verified_early().isNotNull()
        }
    if table is TRANSFERS:
        conditions["range"] = {
            table.qualified(name): condition
            for name, condition in rules.amount_violations().items()
        }
        conditions["status"] = rules.status_violations()
    return conditions


def _report_row(section: str, subject: str, count: Column) -> dict[str, Column]:
    return {
        "section": lit(section),
        "subject": lit(subject),
        "value": lit(None).cast("string"),
        "n": count,
    }


def _value_counts(df: DataFrame, table: Table) -> DataFrame:
    columns = {table.qualified(name): name for name in rules.CATEGORICAL_COLUMNS[table]}
    counts = checks.value_frequencies(df, columns)
    return project(
        counts,
        {
            "section": lit("values"),
            "subject": "column_name",
            "value": "value",
            "n": "n",
        },
    )
