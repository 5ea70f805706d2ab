"""Append daily batches to the transfers table, committing each batch atomically."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from riskframe.schemas import TRANSFER_UPDATES, TRANSFERS
from riskframe.sources.paths import list_committed_partitions
from riskframe.sources.scratch import materialize, resolve_output_dir
from riskframe.sources.sinks import replace_table
from riskframe.sources.tables import read_raw, create_report_df, table_path

log = logging.getLogger(__name__)

_KEY = TRANSFERS.key
_INITIAL_DELIVERY = "initial"
_REPORT_SCHEMA = (
    "batch_no int, rows_offered long, null_keys long, repeated_keys long, stored_keys long, "
    "accepted boolean, table_rows long"
)


def append_transfer_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the update feed's batches to the transfers table, rejecting any that violate the primary key."""
    path = table_path(resolve_output_dir(spark, output_dir), "delivered_transfers")
    if _INITIAL_DELIVERY not in list_committed_partitions(spark, path, "delivery"):
        replace_table(
            read_raw(spark, data_dir, TRANSFERS), f"{path}/delivery={_INITIAL_DELIVERY}"
        )
    return append_batches(read_raw(spark, data_dir, TRANSFER_UPDATES), path)


def read_committed_transfers(spark: SparkSession, path: str) -> DataFrame:
    """Read transfers with their ``delivery`` partition column, skipping uncommitted partitions."""
    partition_paths = [
        f"{path}/delivery={delivery}"
        for delivery in sorted(list_committed_partitions(spark, path, "delivery"))
    ]
    return (
        spark.read.schema(f"{TRANSFERS.schema.toDDL()}, delivery string")
        .option("basePath", path)
        .parquet(*partition_paths)
    )


def compute_delivery_names(feed: DataFrame) -> dict[int, str]:
    """Map each ``batch_no`` to a name with an order-independent checksum, since batch numbers can be reused."""
    row_hash = xxhash64(to_json(struct("update_id", *TRANSFERS.columns))).cast(
        "decimal(28, 0)"
    )
    checksums = feed.groupBy("batch_no").agg(F.sum(row_hash)).collect()
    return {
        batch_no: f"{batch_no}-{int(checksum) % 2**64:016x}"
        for batch_no, checksum in sorted(checksums)
    }


def append_batches(feed: DataFrame, path: str) -> DataFrame:
    """Validate and append batches in ascending ``batch_no`` order, and report whether each was accepted.

    A batch is rejected if any key is null, duplicated within the batch, or already in the table. Each accepted
    batch is written to its own partition. Reruns are idempotent: a batch already stored with identical rows is
    skipped, while a reused batch number with different rows is treated as a new delivery.
    """
    spark = feed.sparkSession
    stored = read_committed_transfers(spark, path)
    key_counts = feed.groupBy("batch_no", _KEY).agg(count("*").alias("copies"))
    overlaps = materialize(_count_key_overlaps(key_counts, stored))
    # Safe to collect: all three results have one row per delivery.
    delivery_names = compute_delivery_names(feed)
    batch_stats = sorted(_count_key_violations(key_counts).collect())
    row_counts = dict(stored.groupBy("delivery").count().collect())

    table_rows = sum(
        n_rows
        for delivery, n_rows in row_counts.items()
        if delivery not in delivery_names.values()
    )
    appended_batches, report = [], []
    existing_key_counts = _count_existing_keys(overlaps, appended_batches)
    for batch in batch_stats:
        batch_no, delivery = batch.batch_no, delivery_names[batch.batch_no]
        stored_keys = (
            0 if delivery in row_counts else existing_key_counts.get(batch_no, 0)
        )
        is_accepted = not (batch.null_keys or batch.repeated_keys or stored_keys)
        if is_accepted and delivery not in row_counts:
            batch_df = feed.filter(col("batch_no") == batch_no).select(
                *TRANSFERS.columns
            )
            row_counts[delivery] = replace_table(
                batch_df, f"{path}/delivery={delivery}"
            ).rows
            appended_batches.append(batch_no)
            existing_key_counts = _count_existing_keys(overlaps, appended_batches)
            log.info("batch %d: %d rows appended", batch_no, row_counts[delivery])
        table_rows += row_counts.get(delivery, 0)
        report.append(
            {
                **batch.asDict(),
                "stored_keys": stored_keys,
                "accepted": is_accepted,
                "table_rows": table_rows,
            }
        )
    return create_report_df(spark, report, _REPORT_SCHEMA)


def _count_key_violations(key_counts: DataFrame) -> DataFrame:
    has_key = col(_KEY).isNotNull()
    return key_counts.groupBy("batch_no").agg(
        F.sum("copies").alias("rows_offered"),
        zeroifnull(F.sum(when(~has_key, col("copies")))).alias("null_keys"),
        count_if(has_key & (col("copies") > 1)).alias("repeated_keys"),
    )


def _count_key_overlaps(key_counts: DataFrame, stored: DataFrame) -> DataFrame:
    """Count incoming keys, grouped by the set of ``batches`` and the stored ``delivery`` that contain them.

    This is the only scan of the stored keys. Every batch is validated against its result.
    """
    batches_by_key = (
        key_counts.dropna(subset=_KEY)
        .groupBy(_KEY)
        .agg(sort_array(collect_set("batch_no")).alias("batches"))
    )
    return (
        batches_by_key.join(stored.select(_KEY, "delivery"), _KEY, "left")
        .groupBy("batches", "delivery")
        .count()
    )


def _count_existing_keys(
    overlaps: DataFrame, appended_batches: list[int]
) -> dict[int, int]:
    """Count each batch's keys that already exist in the table, including those added by ``appended_batches``."""
    previously_stored = col("delivery").isNotNull()
    newly_appended = arrays_overlap("batches", lit(appended_batches).cast("array<int>"))
    conflicts = overlaps.withColumn("batch_no", explode("batches")).filter(
        previously_stored | newly_appended
    )
    return dict(conflicts.groupBy("batch_no").sum("count").collect())
