"""Approximate profiling reports. Each task builds a fixed-size sketch, and only the sketches are shuffled."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from riskframe.operators.relational import explode_rows, union_by_name
from riskframe.schemas import PAYMENT_TABLES, TRANSFERS, Table
from riskframe.sources.scratch import resolve_output_dir
from riskframe.sources.sinks import replace_table
from riskframe.sources.tables import read_raw, read_table, table_path

# HyperLogLog with 2 ** 14 registers: at most 16 KB, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an estimated quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_ID_COLUMNS = ("user_id", "recipient_id", "device_id", "ip_address")


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's distinct non-null values."""
    # Hash first so that the sketch accepts any data type and does not ignore empty strings.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K
    )


def approx_active_senders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and trailing 30-day distinct senders per payout currency, from stored daily sketches."""
    group_keys = ["receive_currency", "created_date"]
    transfers = read_table(spark, data_dir, TRANSFERS).dropna(
        subset=["user_id", *group_keys]
    )
    daily_sketches = transfers.groupBy(*group_keys).agg(
        count("*").alias("n_transfers"), distinct_sketch("user_id").alias("senders")
    )
    stored_sketches = replace_table(
        daily_sketches,
        table_path(resolve_output_dir(spark, output_dir), "daily_sender_sketches"),
    ).frame
    return stored_sketches.select(
        *group_keys,
        "n_transfers",
        active_senders(days=1).alias("senders_1d"),
        active_senders(days=30).alias("senders_30d"),
    )


def active_senders(days: int) -> Column:
    """Merge daily sketches to estimate distinct senders over the ``days`` calendar days ending on each row's date."""
    date_window = Window.partitionBy("receive_currency").orderBy(
        unix_date(col("created_date").cast("date"))
    )
    return hll_sketch_estimate(
        hll_union_agg("senders").over(date_window.rangeBetween(1 - days, 0))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of positive amounts per currency pair."""
    quantiles = percentile_approx(
        "send_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        read_raw(spark, data_dir, TRANSFERS)
        .filter(col("send_amount") > 0)
        .groupBy("send_currency", "receive_currency")
        .agg(
            count("*").alias("n"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find the senders, recipients, devices and IP addresses that account for at least ``min_share`` of transfers.

    The count error, as a fraction of rows, is below ``min_share / 4``. Every value with a share of at least
    ``min_share`` is reported, and no value with a share below ``min_share / 2`` is.
    """
    # A frequent-items sketch with m counters has a maximum error of 3.5 / m times the row count.
    num_candidates = int(2 / min_share)
    max_items_tracked = int(16 / min_share)
    column_stats = explode_rows(
        {
            "column_name": lit(name),
            "n_total": count(name),
            "top": expr(
                f"approx_top_k({name}, {num_candidates}, {max_items_tracked}) FILTER (WHERE {name} IS NOT NULL)"
            ),
        }
        for name in _ID_COLUMNS
    )
    return (
        read_raw(spark, data_dir, TRANSFERS)
        .select(column_stats)
        .select("column_name", inline("top").alias("value", "n_estimate"), "n_total")
        .filter(col("n_estimate") >= 0.75 * min_share * col("n_total"))
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the payment tables with exact null counts and approximate distinct counts."""

    def profile_table(table: Table) -> DataFrame:
        column_stats = explode_rows(
            {
                "table_name": lit(table.name),
                "column_name": lit(name),
                "n_rows": count("*"),
                "n_null": count("*") - count(name),
                "n_distinct": hll_sketch_estimate(distinct_sketch(name)),
            }
            for name in table.columns
        )
        return read_raw(spark, data_dir, table).select(column_stats)

    return union_by_name(map(profile_table, PAYMENT_TABLES))
