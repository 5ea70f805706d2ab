"""Test the fraud models on held-out transfers."""

import math
from collections import defaultdict
from datetime import UTC, date, datetime

import pandas as pd
import pytest

from riskframe.errors import LoadError, SingleClassError
from riskframe.plans import features, models
from riskframe.plans.models.classifier import model_inputs
from tests.support import (
    assert_same_rows,
    read_rows,
    get_sample_data_path,
    write_tables,
)

CUTOFF = "2026-05-01"


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="module")
def features_dir(spark, data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("features"))
    features.fraud_feature_view(spark, data_dir, output_dir)
    return output_dir


def read_labels(data_dir, cutoff=None):
    labels = defaultdict(bool)
    for row in read_rows(data_dir, "fraud_labels"):
        is_available = cutoff is None or (
            row["labelled_at"] and f"{row['labelled_at']:%Y-%m-%d}" < cutoff
        )
        if is_available and row["is_fraud"] is not None:
            labels[row["transaction_id"]] |= row["is_fraud"]
    return dict(labels)


def dates(data_dir):
    return {
        row["transaction_id"]: row["created_ts"][:10]
        for row in read_rows(data_dir, "transfers")
        if row["created_ts"]
    }


def area_under_roc(rows, score_col, labels):
    pdf = pd.DataFrame(
        [
            (row[score_col], labels[row.transaction_id])
            for row in rows
            if row.transaction_id in labels
        ]
    )
    ranks, n_fraud = pdf[0].rank(), pdf[1].sum()
    return (
        (ranks[pdf[1]].sum() - n_fraud * (n_fraud + 1) / 2)
        / n_fraud
        / (len(pdf) - n_fraud)
    )


def test_scores_cover_all_holdout_transfers_and_meet_min_auc(spark, data_dir):
    rows = models.fraud_model_scores(spark, data_dir).collect()
    assert sorted(row.transaction_id for row in rows) == sorted(
        key for key, day in dates(data_dir).items() if day >= CUTOFF
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert area_under_roc(rows, "score", read_labels(data_dir)) >= 0.85


def test_outcomes_and_late_labels_do_not_leak_into_scores(spark, tmp_path):
    original_dir = get_sample_data_path("sf0.001")
    tables = {
        name: read_rows(original_dir, name)
        for name in ("users", "recipients", "login_events", "transfers", "fraud_labels")
    }
    for transfer in tables["transfers"][::2]:
        transfer.update(status="failed", decline_reason="low_balance")
        late_label = {"is_fraud": True, "labelled_at": datetime(2026, 5, 1, tzinfo=UTC)}
        tables["fraud_labels"].append(
            {"transaction_id": transfer["transaction_id"], **late_label}
        )
    actual_scores = dict(
        models.fraud_model_scores(spark, write_tables(tmp_path, **tables)).collect()
    )
    assert actual_scores == pytest.approx(
        dict(models.fraud_model_scores(spark, original_dir).collect()), abs=1e-6
    )


def test_training_requires_both_classes(spark, empty):
    with pytest.raises(SingleClassError):
        models.fraud_model_scores(spark, empty)


def test_linear_and_tree_models_outperform_amount_baseline(
    spark, data_dir, features_dir, tmp_path
):
    rows = models.fraud_model_comparison(
        spark, data_dir, str(tmp_path), features_dir=features_dir
    ).collect()
    labels = read_labels(data_dir)
    holdout_labels = [
        (key, labels[key])
        for key, day in dates(data_dir).items()
        if day >= CUTOFF and key in labels
    ]
    assert_same_rows([row[:2] for row in rows], holdout_labels)
    aucs = {
        name: area_under_roc(rows, name, labels)
        for name in ("baseline_score", "linear_score", "tree_score")
    }
    assert min(aucs["linear_score"], aucs["tree_score"]) > max(
        0.85, aucs["baseline_score"]
    )
    saved_aucs = {
        row["score_name"]: row["area_under_roc"]
        for row in read_rows(str(tmp_path), "model_comparison")
    }
    assert saved_aucs == pytest.approx(aucs, abs=1e-9)


def test_walk_forward_uses_only_labels_available_before_each_month(
    spark, data_dir, features_dir, tmp_path
):
    rows = models.fraud_walk_forward(
        spark, data_dir, str(tmp_path), features_dir=features_dir
    ).collect()
    labels = read_labels(data_dir)
    txn_dates = dates(data_dir)
    saved_aucs = {
        row["test_month"]: row["area_under_roc"]
        for row in read_rows(str(tmp_path), "monthly_performance")
    }
    assert sorted(saved_aucs) == ["2026-04", "2026-05", "2026-06"]
    for month, auc in saved_aucs.items():
        scored = [row for row in rows if row.test_month == month]
        n_available = sum(
            key in txn_dates and txn_dates[key] < month
            for key in read_labels(data_dir, f"{month}-01")
        )
        expected = [
            (key, month, labels[key], n_available)
            for key, day in txn_dates.items()
            if day[:7] == month and key in labels
        ]
        assert_same_rows([row[:4] for row in scored], expected)
        assert (
            0.85
            <= auc
            == pytest.approx(area_under_roc(scored, "score", labels), abs=1e-9)
        )


def test_walk_forward_returns_zero_scores_for_month_without_training_data(spark):
    rows = models.fraud_walk_forward(
        spark, get_sample_data_path("sf0.001"), first_month=date(2026, 1, 1), months=1
    ).collect()
    assert {(row.n_available, row.score) for row in rows} == {(0, 0.0)}


def test_threshold_curve_counts_scores_at_or_above_each_threshold(spark):
    data_dir = get_sample_data_path("sf0.001")
    labels = read_labels(data_dir)
    scores = dict(models.fraud_model_scores(spark, data_dir).collect())
    curve = sorted(models.fraud_threshold_curve(spark, data_dir).collect())
    assert (curve[0].fraud_recall, curve[0].false_positive_rate) == (1.0, 1.0)
    for row in curve:
        flagged = [
            labels[key]
            for key in scores.keys() & labels.keys()
            if scores[key] >= row.min_score
        ]
        assert (row.tp, row.fp, row.hit_rate) == (
            sum(flagged),
            flagged.count(False),
            sum(flagged) / len(flagged),
        )


def test_alert_queue_meets_min_precision_and_every_alert_has_reasons(
    spark, data_dir, tmp_path
):
    queue = models.raw_data_to_alert_queue(spark, data_dir, str(tmp_path)).collect()
    queue.sort(key=lambda row: (-row.score, row.transaction_id))
    assert [row.queue_rank for row in queue] == list(range(1, len(queue) + 1))
    assert queue[-1].score >= 0.5
    labels = read_labels(data_dir)
    alert_labels = [
        labels[row.transaction_id] for row in queue if row.transaction_id in labels
    ]
    assert sum(alert_labels) >= max(15, 0.5 * len(alert_labels))
    expected_outputs = {
        "tables",
        "validation_report",
        "features",
        "fraud_model",
        "fraud_scores",
        "alert_queue",
    }
    assert {path.stem for path in tmp_path.iterdir()} == expected_outputs

    contributions = defaultdict(list)
    input_features = model_inputs()
    for row in (
        models.model_alert_reasons(spark, data_dir).orderBy("reason_rank").collect()
    ):
        assert row.feature in input_features
        assert row.odds_factor == pytest.approx(math.exp(row.log_odds_added))
        contributions[row.transaction_id].append(row.log_odds_added)
    assert contributions.keys() == {row.transaction_id for row in queue}
    assert all(
        log_odds == sorted(log_odds, reverse=True)[:3] and log_odds[-1] > 0
        for log_odds in contributions.values()
    )


def test_duplicate_primary_key_fails_pipeline_before_writing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", recipients=[{"recipient_id": "R"}] * 2)
    with pytest.raises(LoadError, match="repeated recipient_id"):
        models.raw_data_to_alert_queue(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_anomaly_scores_detect_fraud_without_labels(spark, data_dir):
    assert (
        area_under_roc(
            models.transfer_anomaly_scores(spark, data_dir).collect(),
            "anomaly_score",
            read_labels(data_dir),
        )
        >= 0.8
    )


def test_anomaly_scores_are_finite_and_ties_break_by_lowest_id(spark, tmp_path):
    amounts = [*[math.inf] * 3, math.nan, None, -5.0, *[1.0] * 45]
    transfers = [
        {"transaction_id": f"T{n:02}", "send_amount": amount}
        for n, amount in enumerate(amounts)
    ]
    rows = sorted(
        models.transfer_anomaly_scores(
            spark, write_tables(tmp_path, transfers=transfers)
        ).collect()
    )
    assert all(0 <= row.anomaly_score < math.inf for row in rows)
    assert [row.is_outlier for row in rows] == [True] * 2 + [False] * 49
