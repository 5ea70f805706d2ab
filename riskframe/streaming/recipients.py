"""Streaming watchlist of recipients with many distinct senders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod, xxhash64

from riskframe.operators.ranking import top_k_per_group
from riskframe.operators.relational import join_aggregate
from riskframe.schemas import TRANSFERS
from riskframe.sources.keyed import KeyedTable
from riskframe.sources.scratch import Staged, resolve_output_dir
from riskframe.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    build_foreach_batch_writer,
    read_stream,
    run,
)

WATCHLIST_MIN_SENDERS = 5


def stream_recipient_senders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = 32,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track recipients with at least five distinct senders, and the time of the fifth sender's first transfer.

    State is one small row per recipient-sender pair rather than a set, which avoids skew from busy recipients.
    Rows are hash-partitioned by recipient into ``buckets``, and each batch reads only the affected buckets.
    Use more buckets for more recipients. The bucket count must not change for an existing ``output_dir``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    key_cols = ("recipient_id", "user_id")
    pair_stats = (
        read_stream(spark, data_dir, TRANSFERS, pace)
        .dropna(subset=[*key_cols, "created_epoch"])
        .groupBy(*key_cols)
        .agg(
            count("*").alias("n_transfers"), F.min("created_epoch").alias("first_epoch")
        )
    )
    bucket = pmod(xxhash64("recipient_id"), lit(buckets))
    senders_table = KeyedTable(
        spark,
        f"{output_root}/recipient_senders_in_{buckets}",
        pair_stats.schema,
        key_cols,
        part=bucket,
    )
    watchlist_table = KeyedTable(
        spark,
        f"{output_root}/watched_recipients",
        _build_watchlist(senders_table.read()).schema,
        ("recipient_id",),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if senders_table.next_version() < batch_id:
            raise ValueError(
                f"{output_root} was begun with another number of buckets than {buckets}"
            )
        with Staged(batch_df, buckets=collect_set(bucket)) as staged:
            senders_table.merge(staged.frame, batch_id)
            affected_recipients = staged.frame.select("recipient_id").distinct()
            stored_pairs = senders_table.read(parts=staged.totals["buckets"])
            watchlist_table.merge(
                _build_watchlist(
                    join_aggregate(
                        stored_pairs, affected_recipients, "recipient_id", "left_semi"
                    )
                ),
                batch_id,
            )

    run(
        spark,
        pace,
        build_foreach_batch_writer(
            pair_stats, upsert_batch, output_root, "recipient_senders"
        ),
    )
    return watchlist_table.read()


def _build_watchlist(pair_stats: DataFrame) -> DataFrame:
    totals = pair_stats.groupBy("recipient_id").agg(
        count("*").alias("n_senders"),
        F.sum("n_transfers").alias("n_transfers"),
        F.min("first_epoch").alias("first_epoch"),
    )
    earliest_senders = top_k_per_group(
        pair_stats, "recipient_id", ["first_epoch"], WATCHLIST_MIN_SENDERS, "place"
    )
    fifth_sender = earliest_senders.filter(col("place") == WATCHLIST_MIN_SENDERS)
    return totals.join(
        fifth_sender.select(
            "recipient_id", col("first_epoch").alias("fifth_sender_epoch")
        ),
        "recipient_id",
    )
