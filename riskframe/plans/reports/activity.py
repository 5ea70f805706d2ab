"""Activity reports that use partition and file pruning to read only the requested dates or accounts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit

from riskframe.functions.times import date_string, hour_of_day
from riskframe.operators.ranking import with_running_totals
from riskframe.operators.relational import join_aggregate, project, union_by_name
from riskframe.plans.features.signals import login_failed, transfer_failed
from riskframe.plans.ingest.publish import TIMELINES, write_entity_timelines
from riskframe.schemas import LOGIN_EVENTS, TRANSFERS
from riskframe.sources.scratch import resolve_output_dir
from riskframe.sources.sinks import read_clustered
from riskframe.sources.tables import (
    create_empty_df,
    read_table,
    table_path,
    with_derived_columns,
)

_HISTORY_COLUMNS = (
    "transaction_id",
    "user_id",
    "recipient_id",
    "send_amount",
    "send_currency",
    "status",
    "device_id",
    "ip_address",
    "login_success",
)


def activity_by_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2026, 3, 1),
    last_day: date = date(2026, 3, 31),
) -> DataFrame:
    """Count transfers, logins, failures and distinct users per hour and IP country over an inclusive date range.

    For ingested tables, this uses the precomputed epoch, date, hour and IP country and skips dates outside the range.
    """
    date_range = first_day, last_day + timedelta(days=1)
    common_columns = {"ip_country": "ip_country", "user_id": "user_id"}
    transfer_columns = {
        "event_date": "created_date",
        "event_hour": "created_hour",
        **common_columns,
    }
    transfer_columns |= {
        "n_transfers": lit(True),
        "n_failed_transfers": transfer_failed(),
    }
    login_columns = {
        "event_date": date_string("login_epoch"),
        "event_hour": hour_of_day("login_epoch"),
        **common_columns,
    }
    login_columns |= {"n_logins": lit(True), "n_failed_logins": login_failed()}
    events = union_by_name(
        project(read_table(spark, data_dir, table, *date_range), columns)
        for table, columns in (
            (TRANSFERS, transfer_columns),
            (LOGIN_EVENTS, login_columns),
        )
    )
    count_exprs = [
        count_if(name).alias(name) for name in events.columns if name.startswith("n_")
    ]
    hourly_groups = events.groupBy("event_date", "event_hour", "ip_country")
    return hourly_groups.agg(*count_exprs, count_distinct("user_id").alias("n_users"))


def account_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    senders: Sequence[str] = ("U00000017", "U00000042"),
    recipients: Sequence[str] = ("R00000029",),
    timelines_dir: str | None = None,
) -> DataFrame:
    """Return the full history of the given senders and recipients from the stored timelines, ranked by time.

    ``timelines_dir`` is the output directory of a previous ``write_entity_timelines`` run. If omitted,
    timelines for all accounts are written first.
    """
    if not timelines_dir:
        timelines_dir = resolve_output_dir(spark, output_dir)
        write_entity_timelines(spark, data_dir, timelines_dir)
    return read_histories(spark, timelines_dir, senders, recipients)


def read_histories(
    spark: SparkSession,
    timelines_dir: str,
    senders: Sequence[str] = (),
    recipients: Sequence[str] = (),
) -> DataFrame:
    """Read the timeline rows for the given accounts, skipping files that cannot contain them.

    ``time_rank`` is the SQL ``RANK`` by event time within each layout and account, with null timestamps last.
    """

    def read_timeline(layout: str) -> DataFrame:
        table, key = TIMELINES[layout]
        schema = with_derived_columns(
            create_empty_df(spark, table.schema), table
        ).schema
        account_ids = senders if key == "user_id" else recipients
        df = read_clustered(
            spark, table_path(timelines_dir, layout), schema, key, account_ids
        )
        return df.withColumns(
            {
                "layout": lit(layout),
                "entity_id": col(key),
                "epoch_seconds": col(table.epoch),
            }
        )

    rank_keys = ["layout", "entity_id", "_second"]
    events = union_by_name(map(read_timeline, TIMELINES)).withColumn(
        "_second", coalesce("epoch_seconds", lit(2**63 - 1))
    )
    running_counts = with_running_totals(
        events.groupBy(*rank_keys).count(), rank_keys[:2], ["_second"], so_far="count"
    )
    ranks = running_counts.select(
        *rank_keys, (col("so_far") - col("count") + 1).alias("time_rank")
    )
    return join_aggregate(events, ranks, rank_keys).select(
        *rank_keys[:2], "time_rank", "epoch_seconds", *_HISTORY_COLUMNS
    )
