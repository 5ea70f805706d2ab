"""Streaming jobs on the feed of new and corrected transfers. Rows with the same ``update_id`` are duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    unix_seconds,
)

from riskframe.functions.times import DAY, HOUR, period_start
from riskframe.functions.values import any_of
from riskframe.operators.relational import project, union_by_name
from riskframe.plans.quality import rules
from riskframe.schemas import TRANSFER_UPDATES, TRANSFERS
from riskframe.sources.keyed import KeyedTable
from riskframe.sources.scratch import resolve_output_dir
from riskframe.sources.tables import table_path
from riskframe.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    build_foreach_batch_writer,
    build_parquet_writer,
    deduplicate_stream,
    read_stream,
    run,
)

_KEY = TRANSFERS.key
_STATE_OUTPUT_COLUMNS = (
    "update_id",
    "n_versions",
    "user_id",
    "recipient_id",
    "created_epoch",
    "send_amount",
    "status",
    "decline_reason",
)


def stream_upsert_transfers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest version of each transfer from a feed with duplicate and out-of-order rows.

    The table stores full rows, but only its main columns are returned. Rows with a null key are quarantined.
    """
    output_root = resolve_output_dir(spark, output_dir)
    feed_df = read_stream(spark, data_dir, TRANSFER_UPDATES, pace)
    latest_record = max_by(
        struct(*TRANSFERS.columns, "created_epoch", "update_id"), "update_id"
    )
    latest_df = (
        deduplicate_stream(feed_df.filter(col(_KEY).isNotNull()), "update_id")
        .groupBy(_KEY)
        .agg(latest_record.alias("newest"), count("*").alias("n_versions"))
        .select("newest.*", "n_versions")
    )
    null_key_df = feed_df.filter(col(_KEY).isNull()).select(*TRANSFER_UPDATES.columns)
    table = KeyedTable(
        spark, f"{output_root}/transfer_state", latest_df.schema, (_KEY,)
    )
    run(
        spark,
        pace,
        build_foreach_batch_writer(
            latest_df, table.merge, output_root, "transfer_state"
        ),
        build_parquet_writer(
            null_key_df,
            table_path(output_root, "keyless_feed_rows"),
            output_root,
            "keyless_feed_rows",
        ),
    )
    return table.read().select(_KEY, *_STATE_OUTPUT_COLUMNS)


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    late_after: int = DAY,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count the feed's rows, distinct updates, late updates and data quality violations per delivery hour."""
    output_root = resolve_output_dir(spark, output_dir)
    delivered_epoch = unix_seconds("delivered_at")
    violations = {
        "n_no_key": col(_KEY).isNull(),
        "n_no_time": col("created_epoch").isNull(),
        "n_late": delivered_epoch - col("created_epoch") > late_after,
        "n_out_of_range": any_of(*rules.amount_violations().values()),
        "n_status_conflict": any_of(*rules.status_violations().values()),
    }
    flagged_df = project(
        read_stream(spark, data_dir, TRANSFER_UPDATES, pace),
        {
            "hour_epoch": period_start(delivered_epoch, HOUR),
            "update_id": "update_id",
            **violations,
        },
    )
    deliveries_df = flagged_df.select("hour_epoch", lit(True).alias("n_rows"))
    updates_df = deduplicate_stream(flagged_df, "update_id").withColumn(
        "n_updates", lit(True)
    )
    count_exprs = [
        count_if(name).alias(name) for name in ("n_rows", "n_updates", *violations)
    ]
    hourly_df = (
        union_by_name([deliveries_df, updates_df])
        .groupBy("hour_epoch")
        .agg(*count_exprs)
    )

    table = KeyedTable(
        spark, f"{output_root}/feed_quality", hourly_df.schema, ("hour_epoch",)
    )
    run(
        spark,
        pace,
        build_foreach_batch_writer(hourly_df, table.merge, output_root, "feed_quality"),
    )
    return table.read()
