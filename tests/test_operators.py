"""Test the smaller general-purpose operators against brute-force and manually computed results."""

import hashlib
import statistics
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from riskframe.errors import LoadError
from riskframe.operators import changes, checks, evaluation, ranking, sampling, sessions
from riskframe.operators.median import exact_median
from tests.support import assert_same_rows, frame, settings


def test_sessionize_gap_threshold_is_inclusive(spark):
    timestamps = [-11, -1, -1, 9, 20, None]
    events_df = frame(
        spark,
        "key int, t long, n int",
        [*[(1, t, 1) for t in timestamps], (None, 0, 1)],
    )
    sessions_df = sessions.sessionize(
        events_df, "key", "t", gap=10, totals={"n": F.sum}
    )
    assert_same_rows(sessions_df.collect(), [(1, -11, 9, 4), (1, 20, 20, 1)])


def test_merge_sessions_merges_nested_intervals(spark):
    sessions_df = frame(
        spark,
        "key int, start_epoch long, end_epoch long",
        [(1, 0, 100), (1, 0, 1), (1, 5, 6), (1, 102, 103)],
    )
    assert_same_rows(
        sessions.merge_sessions(sessions_df, "key", 2, {}).collect(), [(1, 0, 103)]
    )


def test_membership_intervals_match_sliding_window_distinct_count(spark):
    rng = Random(3)
    events = [(1, rng.randrange(6), rng.randrange(100)) for _ in range(60)]
    events_df = frame(spark, "key int, member int, t long", events)
    intervals = sessions.compute_membership_intervals(
        events_df, "key", "member", "t", 7
    ).collect()
    for as_of in range(110):
        active_count = sum(row.enters <= as_of for row in intervals) - sum(
            row.leaves <= as_of for row in intervals
        )
        assert active_count == len(
            {member for _, member, t in events if as_of - 7 <= t <= as_of}
        )


@pytest.mark.parametrize("max_values", [10_000, 16])
def test_exact_median_for_groups_below_and_above_max_values(spark, max_values):
    rng = Random(5)
    rows = [("spread", rng.lognormvariate(0, 3)) for _ in range(600)]
    rows += [("odd", rng.uniform(-1, 1)) for _ in range(301)]
    rows += [
        ("lopsided", value) for value in [*map(float, range(100)), *[1000.0] * 100]
    ]
    rows += [("alone", 2.0)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    df = frame(spark, "key string, v double", [*rows, (None, 1.0), ("alone", None)])
    medians_df = exact_median(df, "key", "v", "median", max_values, pivots=16)
    assert_same_rows(
        medians_df.collect(),
        [(key, statistics.median(values)) for key, values in groups.items()],
    )


def test_global_rank_is_consecutive_across_range_partitions(spark):
    df = spark.range(500).withColumn("v", col("id") % 3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ranked_df = ranking.global_rank(df, [desc("v"), "id"], "rank")
    sorted_ids = sorted(range(500), key=lambda n: (-(n % 3), n))
    assert_same_rows(
        ranked_df.select("rank", "id").collect(), enumerate(sorted_ids, start=1)
    )


@pytest.mark.parametrize(
    ("n", "fraction", "n_train"),
    [
        (10, 0.7, 7),
        (90, 0.7, 62),
        (1, 0.7, 0),
        (0, 0.7, 0),
        (9, 1, 9),
        (30_000, 0.5, 15_000),
    ],
)
def test_train_test_split_is_exact(spark, n, fraction, n_train):
    train_df, test_df = sampling.exact_train_test_split(
        spark.range(n), "id", fraction, seed=1, max_sorted_rows=2
    )
    shuffled = [
        (i,)
        for i in sorted(
            range(n), key=lambda i: hashlib.md5(f"1:{i}".encode()).hexdigest()
        )
    ]
    assert_same_rows(train_df.collect(), shuffled[:n_train])
    assert_same_rows(test_df.collect(), shuffled[n_train:])


def test_upsert_keeps_latest_version_per_key(spark):
    schema = "key string, version long, v string"
    target_df = frame(
        spark,
        schema,
        [("a", None, "old"), ("b", 5, "kept"), ("c", 5, "same"), ("d", None, "alone")],
    )
    updates = [
        ("a", 1, "first"),
        ("a", 2, None),
        ("a", 2, None),
        ("b", 4, "stale"),
        ("c", 5, "same"),
        ("e", 0, "new"),
        (None, 9, "?"),
    ]
    merged_df = changes.upsert(
        target_df,
        changes.get_latest_versions(frame(spark, schema, updates), "key", "version"),
        "key",
        "version",
    )
    assert_same_rows(
        merged_df.collect(),
        [
            ("a", 2, None),
            ("b", 5, "kept"),
            ("c", 5, "same"),
            ("d", None, "alone"),
            ("e", 0, "new"),
        ],
    )


def test_select_rows_for_recompute_includes_affected_rows_and_lookback(spark):
    df = frame(
        spark, "key int, t long", [(key, t) for key in (1, 2) for t in range(100)]
    )
    recompute_df = changes.select_rows_for_recompute(
        df, frame(spark, "key int, t long", [(1, 45)] * 2), "key", "t", 10
    )
    assert_same_rows(recompute_df.collect(), [(1, t, t >= 40) for t in range(30, 60)])


def test_primary_key_check_rejects_nulls_and_duplicates(spark):
    keys_df = frame(
        spark, "id string", [("a",), ("a",), ("A",), ("a ",), (None,), (None,)]
    )
    with pytest.raises(LoadError, match="null id: 2; repeated id: 1"):
        checks.enforce_primary_keys((keys_df, "id"))
    assert_same_rows(
        checks.find_duplicate_keys(keys_df, "id").collect(), [("a", 2), (None, 2)]
    )
    checks.enforce_primary_keys((keys_df.dropna().distinct(), "id"))


def test_auc_metrics_match_brute_force(spark):
    rng = Random(9)
    rows = [
        (label, round(rng.gauss(label, 1), 1))
        for label in rng.choices([True, False, False], k=300)
    ]
    positives, negatives = (
        [score for label, score in rows if label is target] for target in (True, False)
    )
    roc_auc = statistics.mean(
        (p > n) + (p == n) / 2 for p in positives for n in negatives
    )
    avg_precision = statistics.fmean(
        statistics.fmean(label for label, score in rows if score >= p)
        for p in positives
    )
    metrics_df = evaluation.compute_auc_metrics(
        frame(spark, "label boolean, score double", rows), [], "label", "score"
    )
    assert_same_rows(
        metrics_df.collect(), [(len(positives), len(negatives), roc_auc, avg_precision)]
    )


def test_auc_metrics_do_not_treat_nearly_equal_scores_as_ties(spark):
    rows = [
        (group, n >= 100, 0.99999 + n * 1e-15)
        for group in ("a", None)
        for n in range(200)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        scored_df = frame(spark, "g string, label boolean, score double", rows)
        metrics_df = evaluation.compute_auc_metrics(scored_df, "g", "label", "score")
    assert_same_rows(
        metrics_df.collect(), [(group, 100, 100, 1.0, 1.0) for group in ("a", None)]
    )


def test_running_totals_span_range_partitions_and_include_ties(spark):
    rows = [(None if n % 3 else 1, n // 4, n) for n in range(300)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        totals_df = ranking.with_running_totals(
            frame(spark, "g int, t int, v int", rows), "g", ["t"], total="v"
        )
    expected = [
        (g, t, v, sum(row[2] for row in rows if row[0] == g and row[1] <= t))
        for g, t, v in rows
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_rates_are_null_for_missing_class(spark):
    counts_df = evaluation.confusion_counts(
        frame(spark, "label boolean, flagged boolean", [(False, True)]),
        "label",
        "flagged",
    )
    assert tuple(
        counts_df.select(evaluation.recall(), evaluation.false_positive_rate()).first()
    ) == (None, 1.0)
