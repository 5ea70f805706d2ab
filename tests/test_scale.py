"""Tests that physical plans scale to a large cluster: skew handling, shuffles, scans and pushdown."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    pmod,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from riskframe.functions.times import DAY, HOUR
from riskframe.operators import bayes
from riskframe.operators.lexicon import BROADCAST_BYTES_CONFIG_KEY
from riskframe.operators.measures import Count, Sum
from riskframe.operators.ranking import top_k_per_group
from riskframe.operators.relational import join_aggregate, project
from riskframe.operators.skew import HOT_KEY_ROWS_CONF
from riskframe.operators.timeline import History
from riskframe.plans import alerts, features, quality, reports
from riskframe.plans.features.view import build_feature_view, read_feature_inputs
from riskframe.plans.quality.quarantine import with_rule_violations
from riskframe.schemas import LOGIN_EVENTS
from riskframe.sources.tables import read_payment_tables
from tests.support import get_executed_plan, settings, write_rows

# Simulate large inputs: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}
N_ROWS = 150_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which one hot key accounts for a third of the rows."""
    row_id = col("id")
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(N_ROWS, numPartitions=16).withColumn(
            "key", when(row_id % 3 == 0, 0).otherwise(row_id % 5000)
        )


@pytest.mark.parametrize(
    "seconds", [180 * DAY, 1], ids=["over half a year", "in one second"]
)
def test_hot_key_history_is_split_across_partitions(skewed, seconds):
    events_df = skewed.withColumn("t", col("id") * 97 % seconds)
    history_df = History(
        events_df, "key", "t", {"n": Count(), "total": Sum("id", seconds=HOUR)}
    ).attach()
    partition_stats_df = (
        history_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("*"), F.max("n"), F.max("total"))
    )
    partition_sizes = [row[1] for row in partition_stats_df.collect()]
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < N_ROWS / 8


def test_join_aggregate_uses_skew_join(skewed):
    assert "skew=true" in get_executed_plan(
        join_aggregate(skewed, skewed.groupBy("key").count(), "key")
        .groupBy()
        .sum("id", "count")
    )


@pytest.fixture(scope="module")
def skewed_tables(spark, tmp_path_factory):
    """Create a data directory in which one sender and one recipient each account for a third of the transfers."""
    data_dir = tmp_path_factory.mktemp("skewed")
    row_id = col("id")
    ts = timestamp_seconds(pmod(F.hash(row_id), lit(100 * DAY))).cast("string")
    accounts_df = spark.range(5000)
    accounts_df.select(
        row_id.cast("string").alias("user_id"), ts.alias("signup_ts")
    ).write.parquet(f"{data_dir}/users.parquet")
    recipients_df = accounts_df.select(
        row_id.cast("string").alias("recipient_id"), ts.alias("created_ts")
    )
    recipients_df.write.parquet(f"{data_dir}/recipients.parquet")
    transfer_columns = {
        "transaction_id": row_id.cast("string"),
        "user_id": when(row_id % 3 == 0, 0).otherwise(row_id % 5000).cast("string"),
        "recipient_id": when(row_id % 3 == 1, 0)
        .otherwise(row_id % 5000)
        .cast("string"),
        "created_ts": ts,
    }
    project(spark.range(N_ROWS, numPartitions=16), transfer_columns).write.parquet(
        f"{data_dir}/transfers.parquet"
    )
    write_rows(data_dir, LOGIN_EVENTS, [])
    return str(data_dir)


def screened_transfers(spark, data_dir):
    tables = read_payment_tables(spark, data_dir)
    return (
        with_rule_violations(tables.transfers, tables.users, tables.recipients)
        .groupBy("reasons")
        .count()
    )


def link_checks(spark, data_dir):
    return quality.validation.validation_report(
        read_payment_tables(spark, data_dir), sections=["order"]
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.enrich_transfers,
        reports.sql_corridor_report,
        features.context_flags,
        quality.time_order_violations,
        quality.daily_quality_trend,
        screened_transfers,
        link_checks,
    ],
)
def test_all_account_joins_use_skew_join(spark, skewed_tables, job):
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.files.minPartitionNum": 16}):
        joins = [
            line
            for line in get_executed_plan(job(spark, skewed_tables)).splitlines()
            if "Join" in line
        ]
    assert joins
    assert all("skew=true" in join for join in joins)


def test_rule_signals_use_skew_join_for_hot_recipient(spark, skewed_tables):
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.files.minPartitionNum": 16}):
        signals_df = alerts.scoring.with_rule_signals(
            read_payment_tables(spark, skewed_tables)
        )
        plan = get_executed_plan(signals_df.groupBy(*alerts.scoring.SIGNALS).count())
    [join] = [
        line for line in plan.splitlines() if "Join" in line and "recipient_id" in line
    ]
    assert "skew=true" in join


def count_transfer_scans(spark, df):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        return get_executed_plan(df).count("/transfers.parquet")


def test_validation_scans_transfers_at_most_four_times(spark, awkward):
    assert (
        1
        <= count_transfer_scans(spark, quality.validate_payment_tables(spark, awkward))
        <= 4
    )


def test_feature_view_does_not_rescan_raw_transfers_with_hot_keys(spark, awkward):
    with settings(spark, {HOT_KEY_ROWS_CONF: 100}):
        assert (
            count_transfer_scans(
                spark, build_feature_view(read_feature_inputs(spark, awkward))
            )
            == 0
        )


def test_predict_uses_skew_join_for_non_broadcast_hot_word(spark, skewed):
    messages_df = skewed.selectExpr(
        "id AS message_id", "id % 7 = 0 AS spam", "string(key) AS text"
    )
    with settings(spark, {BROADCAST_BYTES_CONFIG_KEY: 0}):
        predictions_df = bayes.predict(messages_df, bayes.fit(messages_df))
    assert "skew=true" in get_executed_plan(
        predictions_df.groupBy("predicted_spam").count()
    )


def test_top_k_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(
        top_k_per_group(skewed, "key", [desc("id")], 3, "place")
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    "job", [features.user_velocity, features.last_login_asof, reports.top_failed_logins]
)
def test_history_uses_one_shuffle_and_no_join(spark, awkward, job):
    plan = get_executed_plan(job(spark, awkward))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


@pytest.mark.parametrize("busy_rows", [100, 10_000])
def test_feature_view_plan_avoids_unscalable_operators(spark, awkward, busy_rows):
    with settings(spark, {**LARGE_SCALE_CONF, HOT_KEY_ROWS_CONF: busy_rows}):
        plan = get_executed_plan(
            build_feature_view(read_payment_tables(spark, awkward))
        )
    for operator in (
        "Cartesian",
        "NestedLoop",
        "Broadcast",
        "Python",
        "SinglePartition",
    ):
        assert operator not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        lookup_plan = get_executed_plan(
            reports.transfer_lookup(spark, awkward, transaction_id="T007")
        )
        failed_logins_plan = get_executed_plan(
            features.failed_logins_before_transfer(spark, awkward)
        )
    assert "EqualTo(transaction_id,T007)" in lookup_plan
    assert "ReadSchema: struct<transaction_id:string,send_amount:double>" in lookup_plan
    assert "EqualTo(login_success,0)" in failed_logins_plan
    assert (
        "ReadSchema: struct<transaction_id:string,user_id:string,created_ts:string>"
        in failed_logins_plan
    )
