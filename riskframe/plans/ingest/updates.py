"""Jobs that upsert the feed of new and corrected transfers into stored tables.

The row with the highest ``update_id`` is kept for each transfer, regardless of batch. Stored rows retain
their ``update_id``, so applying batches is idempotent and order-independent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from riskframe.functions.values import null_safe_isin
from riskframe.operators.changes import (
    get_latest_versions,
    filter_unapplied_updates,
    upsert,
)
from riskframe.operators.checks import find_duplicate_keys
from riskframe.operators.relational import project, union_by_name
from riskframe.schemas import TRANSFER_UPDATES, TRANSFERS
from riskframe.sources.keyed import KeyedTable
from riskframe.sources.paths import is_committed
from riskframe.sources.scratch import materialize, resolve_output_dir
from riskframe.sources.sinks import (
    complete_pending_swap,
    rebalance_by_partition,
    replace_partitions,
    replace_table,
    swap_date_partitions,
)
from riskframe.sources.tables import read_raw, read_table, table_path

_KEY = TRANSFERS.key
_VERSION = "update_id"
_DATE = "created_date"


def upsert_transfers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the stored transfers, keeping only the latest version of each.

    The first run is a full load; later runs write only changed rows. Writes are atomic, so an interrupted
    run loses no data. Rows with a null key are quarantined in ``keyless_updates``, partitioned by batch.
    """
    output_root = resolve_output_dir(spark, output_dir)
    feed = read_raw(spark, data_dir, TRANSFER_UPDATES)
    replace_partitions(
        feed.filter(col(_KEY).isNull()),
        table_path(output_root, "keyless_updates"),
        "batch_no",
    )

    initial = _with_null_version(read_raw(spark, data_dir, TRANSFERS))
    table = KeyedTable(
        spark, f"{output_root}/current_transfers", initial.schema, (_KEY,)
    )
    latest_updates = materialize(get_latest_versions(feed, _KEY, _VERSION))
    version = table.next_version()
    if version == 0:
        table.replace(upsert(initial, latest_updates, _KEY, _VERSION), version)
    else:
        table.merge(
            filter_unapplied_updates(latest_updates, table.read(), _KEY, _VERSION),
            version,
        )
    return table.read()


def rewrite_changed_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the affected date partitions of the transfers table and return stats for every date."""
    output_root = resolve_output_dir(spark, output_dir)
    path = table_path(output_root, "transfers_by_date")
    journal_path = f"{output_root}/date_swaps"
    initial = _with_null_version(
        read_table(spark, data_dir, TRANSFERS).select(*TRANSFERS.columns, _DATE)
    )
    if not is_committed(spark, path):
        replace_table(rebalance_by_partition(initial, _DATE), path, _DATE)
    complete_pending_swap(spark, initial.schema, path, _DATE, journal_path)

    reader = spark.read.schema(initial.schema)
    stored = reader.parquet(path)
    stats_before = materialize(
        stored.groupBy(_DATE).agg(count("*").alias("rows_before"))
    )
    affected_dates = upsert_date_partitions(
        stored, read_table(spark, data_dir, TRANSFER_UPDATES), path, journal_path
    )
    stats_after = reader.parquet(path).groupBy(_DATE)
    stats_after = stats_after.agg(
        count("*").alias("rows_after"), F.sum("send_amount").alias("amount_after")
    )
    return (
        union_by_name([stats_before, stats_after])
        .groupBy(_DATE)
        .agg(
            zeroifnull(F.sum("rows_before")).alias("rows_before"),
            zeroifnull(F.sum("rows_after")).alias("rows_after"),
            F.sum("amount_after").alias("amount_after"),
        )
        .withColumn("rewritten", null_safe_isin(_DATE, affected_dates))
    )


def upsert_date_partitions(
    stored: DataFrame, feed: DataFrame, path: str, journal_path: str
) -> list[str | None]:
    """Rewrite the partitions at ``path`` for each updated row's old and new date, and return those dates."""
    latest_updates = materialize(
        get_latest_versions(feed.select(*stored.columns), _KEY, _VERSION)
    )
    matched = stored.join(latest_updates, _KEY, "left_semi")
    # Safe to collect: one row per calendar date.
    affected_dates = [
        row[_DATE]
        for row in union_by_name([latest_updates, matched])
        .select(_DATE)
        .distinct()
        .collect()
    ]
    swap_date_partitions(
        upsert(
            stored.filter(null_safe_isin(_DATE, affected_dates)),
            latest_updates,
            _KEY,
            _VERSION,
        ),
        path,
        _DATE,
        affected_dates,
        journal_path,
    )
    return affected_dates


def duplicate_transfer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys across transfers and the feed, separating exact duplicates from conflicting versions."""
    combined = union_by_name(
        read_raw(spark, data_dir, table).select(
            *TRANSFERS.columns, lit(table is TRANSFERS).alias("stored")
        )
        for table in (TRANSFERS, TRANSFER_UPDATES)
    )
    # Find duplicate keys first so that full rows are compared only for those keys.
    duplicate_keys = materialize(
        project(find_duplicate_keys(combined, _KEY), {"_key": _KEY})
    )
    return (
        combined.join(duplicate_keys, col(_KEY).eqNullSafe(col("_key")), "left_semi")
        .groupBy(*TRANSFERS.columns)
        .agg(count("*").alias("copies"), F.max("stored").alias("stored"))
        .groupBy(_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.max("stored").alias("already_stored"),
        )
    )


def _with_null_version(transfers: DataFrame) -> DataFrame:
    return transfers.withColumn(_VERSION, lit(None).cast("long"))
