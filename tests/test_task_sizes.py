"""Sort stages scale their task count with the row count, even when the session has few shuffle partitions."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, spark_partition_id

from riskframe import streaming
from riskframe.functions.times import HOUR
from riskframe.operators import ranking
from riskframe.operators.checks import find_duplicate_keys
from riskframe.operators.measures import Count, Sum
from riskframe.operators.skew import (
    HOT_KEY_ROWS_CONF,
    TASK_ROWS_CONF,
    shuffles_sized_for,
)
from riskframe.operators.timeline import BLOCK_SECONDS, History
from riskframe.plans import features, models, reports
from riskframe.plans.features import plain_sql
from riskframe.plans.features.view import (
    FEATURES,
    build_feature_view,
    read_feature_inputs,
)
from riskframe.plans.reports.plain_sql import TOP_VELOCITY
from riskframe.sources.keyed import KeyedTable
from riskframe.streaming.plain_sql import STREAM_VELOCITY_ALERTS
from tests.support import assert_matches_sql, get_executed_plan, settings, write_tables


def use_single_shuffle_partition(spark, rows_per_task):
    return settings(
        spark, {"spark.sql.shuffle.partitions": 1, TASK_ROWS_CONF: rows_per_task}
    )


def assert_windows_are_sized(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Window \[.*_second.*\n(?:.*\n)*?.*(Exchange .*)", plan)
    assert shuffles
    assert all("REPARTITION_BY_NUM" in shuffle for shuffle in shuffles)


@pytest.mark.parametrize(
    "key",
    ["id % 5000", "IF(id % 2 = 0, -1, id % 5000)"],
    ids=["even keys", "one busy key"],
)
def test_history_partition_size_is_bounded(spark, key):
    df = spark.range(100_000).selectExpr("id", f"{key} AS key", "id * 600 AS t")
    with use_single_shuffle_partition(spark, 20_000):
        history_df = History(
            df, "key", "t", {"n": Count(), "total": Sum("id", seconds=HOUR)}
        ).attach()
        stats_df = history_df.groupBy(spark_partition_id()).agg(
            count("*"), F.max("n"), F.max("total")
        )
        partition_sizes = [row[1] for row in stats_df.collect()]
        assert_windows_are_sized(stats_df)
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) < 10_000


def test_large_hot_key_blocks_get_separate_partitions(spark):
    df = spark.range(32 * 900).selectExpr(
        "0 AS key", f"id * {BLOCK_SECONDS // 900} AS t"
    )
    with use_single_shuffle_partition(spark, 900), settings(
        spark, {HOT_KEY_ROWS_CONF: 100}
    ):
        counts_df = (
            History(df, "key", "t", {"n": Count()})._busy_answers().select("_answer.n")
        )
        partitions = [
            row[1]
            for row in counts_df.groupBy(spark_partition_id())
            .agg(collect_list("n"))
            .collect()
        ]
    assert sorted(n for partition in partitions for n in partition) == list(
        range(32 * 900)
    )
    assert max(map(len, partitions)) == 900


def test_global_rank_scales_range_partitions_with_row_count(spark):
    with use_single_shuffle_partition(spark, 100):
        ranked_df = ranking.global_rank(
            spark.range(1000), [desc("id")], "rank", n_rows=1000
        )
    assert len(ranked_df.inputFiles()) >= 10
    assert dict(ranked_df.collect()) == {n: 1000 - n for n in range(1000)}


def test_running_totals_split_single_group_across_partitions(spark):
    df = spark.range(1000).selectExpr("0 AS g", "id")
    with use_single_shuffle_partition(spark, 50):
        totals_df = ranking.with_running_totals(
            df, "g", ["id"], n_rows=1000, total="id"
        )
        partitions = totals_df.select("id", "total").rdd.glom().collect()
    assert max(map(len, partitions)) < 400
    assert dict(row for partition in partitions for row in partition) == {
        n: n * (n + 1) // 2 for n in range(1000)
    }


@pytest.fixture
def tiny_tasks(spark):
    with settings(spark, {TASK_ROWS_CONF: 200, HOT_KEY_ROWS_CONF: 100}):
        yield


def test_feature_view_sorts_are_sized_by_row_count(spark, awkward, tiny_tasks):
    features_df = build_feature_view(read_feature_inputs(spark, awkward)).select(
        "transaction_id", *FEATURES
    )
    assert_windows_are_sized(features_df)
    assert re.search(
        r"Exchange .*device_id.*REPARTITION_BY_NUM", get_executed_plan(features_df)
    )
    assert_matches_sql(features_df, awkward, plain_sql.FRAUD_FEATURE_VIEW)


class FeaturePlanCaptured(Exception):
    """Raised to abort a job early and pass its DataFrame or planned shuffles to the test."""


@pytest.mark.parametrize(
    "job",
    [
        models.fraud_model_comparison,
        models.fraud_model_scores,
        models.fraud_threshold_curve,
        models.fraud_walk_forward,
        models.model_alert_reasons,
        models.raw_data_to_alert_queue,
    ],
)
def test_model_job_feature_windows_are_sized(
    spark, awkward, tiny_tasks, monkeypatch, job
):
    def capture_plan(df, *_):
        raise FeaturePlanCaptured(df)

    monkeypatch.setattr("riskframe.plans.features.view.replace_by_date", capture_plan)
    with pytest.raises(FeaturePlanCaptured) as exc_info:
        job(spark, awkward)
    assert_windows_are_sized(*exc_info.value.args)


def test_user_velocity_matches_sql_with_sized_windows(spark, awkward, tiny_tasks):
    velocity_df = features.user_velocity(spark, awkward)
    assert_windows_are_sized(velocity_df)
    assert_matches_sql(velocity_df, awkward, plain_sql.USER_VELOCITY)


def test_top_velocity_matches_sql_with_sized_windows(spark, awkward, tiny_tasks):
    top_velocity_df = reports.top_velocity(spark, awkward)
    assert_windows_are_sized(top_velocity_df)
    assert_matches_sql(top_velocity_df, awkward, TOP_VELOCITY)


@pytest.fixture
def snapshots(monkeypatch):
    """Capture the DataFrames passed to ``KeyedTable.replace``."""
    captured, replace = [], KeyedTable.replace
    monkeypatch.setattr(
        KeyedTable,
        "replace",
        lambda table, df, n: captured.append(df) or replace(table, df, n),
    )
    return captured


def test_velocity_snapshot_windows_are_sized(spark, awkward, tiny_tasks, snapshots):
    changes_df = features.refresh_velocity_after_updates(spark, awkward)
    assert_windows_are_sized(*snapshots)
    assert_matches_sql(changes_df, awkward, plain_sql.REFRESH_VELOCITY_AFTER_UPDATES)


def test_large_micro_batch_windows_are_sized(spark, awkward, tiny_tasks, snapshots):
    alerts_df = streaming.stream_velocity_alerts(spark, awkward)
    assert_windows_are_sized(*snapshots)
    assert_matches_sql(alerts_df, awkward, STREAM_VELOCITY_ALERTS)


@pytest.mark.parametrize("own", [None, "2", "9000"])
@pytest.mark.parametrize(
    "setting",
    ["adaptive.coalescePartitions.initialPartitionNum", "files.minPartitionNum"],
)
def test_shuffles_sized_for_only_increases_partitions_and_restores_config_on_error(
    spark, setting, own
):
    conf_key = f"spark.sql.{setting}"
    with use_single_shuffle_partition(spark, 10), settings(
        spark, {conf_key: own} if own else {}
    ):
        with pytest.raises(InterruptedError), shuffles_sized_for(spark, 1000):
            assert int(spark.conf.get(conf_key)) >= max(100, int(own or 0))
            raise InterruptedError
        assert spark.conf.get(conf_key, None) == own


def test_sized_shuffle_is_not_coalesced_to_one_partition_per_core(spark):
    n_rows = 8000 * spark.sparkContext.defaultParallelism
    min_size_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    with use_single_shuffle_partition(spark, 1000), settings(
        spark, min_size_conf
    ), shuffles_sized_for(spark, n_rows):
        counts_df = spark.range(n_rows).groupBy(col("id").cast("string")).count()
        partition_sizes = [
            row[1]
            for row in counts_df.groupBy(spark_partition_id()).sum("count").collect()
        ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < 2000


def get_planned_shuffles(df):
    """Return the partitioning keys and partition count of each shuffle in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        (keys, int(n))
        for keys, n in re.findall(
            r"Exchange \w+partitioning\((.*), (\d+)\), [A-Z]", plan
        )
    ]


def assert_shuffles_are_sized(shuffles, *keys):
    for key in keys:
        partition_counts = [
            n for shuffle_keys, n in shuffles if f"{key}#" in shuffle_keys
        ]
        assert partition_counts and min(partition_counts) > 2, key


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the planned shuffles of every Parquet write, with too few shuffle partitions (two) for the data."""
    shuffles = []
    write_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        shuffles.extend(get_planned_shuffles(writer._df))
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    with settings(spark, {"spark.sql.shuffle.partitions": 2, TASK_ROWS_CONF: 60}):
        yield shuffles


@pytest.fixture(scope="module")
def reviewed(tmp_path_factory):
    """Write 180 days of labelled synthetic transfers, with the high-value ones labelled as fraud."""
    transfers, labels = [], []
    for n in range(180):
        timestamp = datetime(2026, 1, 1) + timedelta(days=n)
        is_fraud = n % 3 == 0
        entity_ids = {
            "user_id": f"U{n % 7}",
            "recipient_id": f"R{n % 11}",
            "device_id": f"D{n % 13}",
        }
        amount = n + 900.0 * is_fraud
        transfers.append(
            {
                "transaction_id": f"T{n}",
                "created_ts": str(timestamp),
                "send_amount": amount,
                **entity_ids,
            }
        )
        labels.append(
            {"transaction_id": f"T{n}", "is_fraud": is_fraud, "labelled_at": timestamp}
        )
    return write_tables(
        tmp_path_factory.mktemp("reviewed"), transfers=transfers, fraud_labels=labels
    )


@pytest.fixture(scope="module")
def features_dir(spark, reviewed, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("features"))
    features.fraud_feature_view(spark, reviewed, output_dir)
    return output_dir


def test_device_and_recipient_first_seen_shuffles_are_sized(spark, reviewed, written):
    assert (
        features.fraud_feature_view(spark, reviewed).filter("new_device").count()
        == 7 * 13
    )
    assert_shuffles_are_sized(written, "device_id", "recipient_id")


def test_account_primary_key_check_shuffles_are_sized(spark, reviewed, monkeypatch):
    def capture_shuffles(*key_checks):
        raise FeaturePlanCaptured(
            [
                shuffle
                for check in key_checks
                for shuffle in get_planned_shuffles(find_duplicate_keys(*check))
            ]
        )

    monkeypatch.setattr(
        "riskframe.plans.features.view.enforce_primary_keys", capture_shuffles
    )
    with use_single_shuffle_partition(spark, 60), pytest.raises(
        FeaturePlanCaptured
    ) as exc_info:
        models.model_alert_reasons(spark, reviewed)
    assert_shuffles_are_sized(*exc_info.value.args, "user_id", "recipient_id")


def test_training_label_join_shuffles_are_sized(spark, reviewed, features_dir, written):
    assert (
        models.fraud_model_scores(spark, reviewed, features_dir=features_dir).count()
        == 60
    )
    assert_shuffles_are_sized(written, "transaction_id")


def test_model_comparison_shuffles_are_sized(spark, reviewed, features_dir, written):
    scores_df = models.fraud_model_comparison(
        spark, reviewed, features_dir=features_dir
    )
    assert dict(scores_df.groupBy("is_fraud").count().collect()) == {
        True: 20,
        False: 40,
    }
    assert_shuffles_are_sized(written, "transaction_id", "level")


def test_threshold_curve_label_join_shuffles_are_sized(
    spark, reviewed, features_dir, written
):
    curve_df = models.fraud_threshold_curve(spark, reviewed, features_dir=features_dir)
    assert_shuffles_are_sized(get_planned_shuffles(curve_df), "transaction_id")
    assert curve_df.agg(F.max("tp"), F.max("fp")).first() == (20, 40)


def test_walk_forward_shuffles_are_sized(spark, reviewed, features_dir, written):
    scores_df = models.fraud_walk_forward(spark, reviewed, features_dir=features_dir)
    assert dict(scores_df.groupBy("n_available").count().collect()) == {
        90: 30,
        120: 31,
        151: 29,
    }
    assert_shuffles_are_sized(written, "transaction_id", "level")


def test_alert_reasons_training_join_shuffles_are_sized(
    spark, reviewed, features_dir, written
):
    reasons_df = models.model_alert_reasons(spark, reviewed, features_dir=features_dir)
    assert {row.transaction_id for row in reasons_df.collect()} == {
        f"T{n}" for n in range(120, 180, 3)
    }
    assert_shuffles_are_sized(written, "transaction_id")


def test_alert_queue_primary_and_foreign_key_check_shuffles_are_sized(
    spark, reviewed, written
):
    queue_df = models.raw_data_to_alert_queue(spark, reviewed)
    assert {row.transaction_id for row in queue_df.collect()} == {
        f"T{n}" for n in range(120, 180, 3)
    }
    assert_shuffles_are_sized(written, "transaction_id", "user_id", "recipient_id")


def test_velocity_refresh_shuffles_are_sized(spark, awkward, written):
    changes_df = features.refresh_velocity_after_updates(spark, awkward)
    assert_shuffles_are_sized(written, "transaction_id", "user_id")
    assert_matches_sql(changes_df, awkward, plain_sql.REFRESH_VELOCITY_AFTER_UPDATES)
