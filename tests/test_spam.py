"""Tests for the spam classifiers on hand-computed cases and held-out data. Messages defined here are synthetic."""

import csv
import hashlib
import math
from collections import defaultdict
from statistics import fmean

import pytest

from riskframe.errors import SingleClassError
from riskframe.operators import bayes
from riskframe.operators.lexicon import BROADCAST_BYTES_CONFIG_KEY
from riskframe.plans import spam
from riskframe.plans.spam.corpus import clean_raw_messages
from tests.support import (
    assert_same_rows,
    frame,
    read_rows,
    get_sample_data_path,
    settings,
    write_tables,
)

TRAINING_ROWS = [
    ("spam", "WIN cash now!"),
    ("spam", "Call now - win"),
    ("ham", "Call me now"),
    ("ham", "I win, call me"),
    ("ham", "ok"),
]


def messages(spark, rows):
    return clean_raw_messages(
        frame(
            spark,
            "message_id long, v1 string, v2 string",
            [(i, *row) for i, row in enumerate(rows)],
        )
    )


def test_likelihood_denominator_includes_empty_and_single_class_tokens(spark):
    model = bayes.fit(messages(spark, TRAINING_ROWS))
    assert model.prior() == 0.4
    expected = [
        ("win", 2, 1, 2 / 7, 1 / 8),
        ("now", 2, 1, 2 / 7, 1 / 8),
        ("call", 1, 2, 1 / 7, 2 / 8),
    ]
    assert_same_rows(model.words.collect(), expected)


def test_scores_match_hand_computed_values(spark):
    cases = {
        "win win": (-3.421817, -4.669709, True),
        "cash prize": (-0.916291, -0.510826, False),
        "call me": (-2.862201, -1.897120, False),
        "now\tok": (-2.169054, -2.590267, True),
        None: (-0.916291, -0.510826, False),
    }
    scored_df = bayes.predict(
        messages(spark, [("ham", text) for text in cases]),
        bayes.fit(messages(spark, TRAINING_ROWS)),
    )
    for row, expected in zip(sorted(scored_df.collect()), cases.values(), strict=True):
        assert (
            row.spam_score,
            row.non_spam_score,
            row.predicted_spam,
        ) == pytest.approx(expected, abs=1e-6)


def test_tied_scores_predict_spam(spark):
    balanced_model = bayes.fit(messages(spark, TRAINING_ROWS[:4]))
    assert (
        bayes.predict(messages(spark, [("ham", "!!!")]), balanced_model)
        .first()
        .predicted_spam
    )


def test_saved_model_preserves_prior_with_empty_vocabulary(spark, tmp_path):
    path = str(tmp_path / "model")
    bayes.fit(messages(spark, TRAINING_ROWS)).save(path)
    bayes.fit(
        messages(spark, [("spam", "a"), ("ham", "b"), ("ham", None), (None, "c")])
    ).save(path)
    loaded_model = bayes.WordModel.load(spark, path)
    assert loaded_model.prior() == 0.25
    assert loaded_model.words.isEmpty()


def test_scoring_with_saved_model_does_not_require_training_data(
    spark, awkward, tmp_path
):
    expected = spam.score_inbox(spark, awkward, str(tmp_path / "out")).collect()
    inbox_only_dir = write_tables(
        tmp_path / "data", sms_inbox=read_rows(awkward, "sms_inbox")
    )
    assert_same_rows(
        spam.score_inbox(
            spark, inbox_only_dir, model_dir=str(tmp_path / "out")
        ).collect(),
        expected,
    )


@pytest.mark.parametrize(
    "job", [spam.fit_word_model, spam.spam_cross_validation, spam.tuned_spam_classifier]
)
def test_training_requires_both_classes(spark, tmp_path, job):
    rows = [{"message_id": i, "v1": "Spam", "v2": "hello"} for i in range(20)]
    with pytest.raises(SingleClassError):
        job(spark, write_tables(tmp_path, sms_messages=rows))


def test_vocabulary_reports_accept_single_class(spark, tmp_path):
    rows = [{"message_id": i, "v1": "ham", "v2": "hello"} for i in range(20)]
    data_dir = write_tables(
        tmp_path,
        sms_messages=rows,
        sms_inbox=[{"message_id": 1, "body": "hello there"}],
    )
    assert_same_rows(
        spam.vocabulary_coverage(spark, data_dir).collect(), [(None, 1, 2, 0, 1, 0.0)]
    )
    assert spam.most_telling_words(spark, data_dir).isEmpty()


def test_classifies_csv_export_and_logs_metrics(spark, tmp_path, caplog):
    caplog.set_level("INFO", "riskframe")
    records = dict(
        enumerate(
            [*TRAINING_ROWS * 3, ("spam", 'Win "£5",\nnow'), ("ham", "")], start=1
        )
    )
    with open(tmp_path / "7.csv", "w", encoding="latin-1", newline="") as file:
        csv.writer(file).writerows([("v1", "v2"), *records.values()])
    shuffled_ids = sorted(
        records, key=lambda i: hashlib.md5(f"42:7:{i}".encode()).hexdigest()
    )
    model = bayes.fit(
        messages(
            spark, [(records[i][0], records[i][1] or None) for i in shuffled_ids[:11]]
        )
    )
    held_out_df = messages(spark, map(records.get, shuffled_ids[11:]))
    expected = sorted(
        bayes.predict(held_out_df, model).drop("n_words", "n_known").collect()
    )

    actual_df = spam.classify_message_exports(
        spark, str(tmp_path / "7.csv"), file_id_pattern=r"(\d+)\.csv"
    )
    assert_same_rows(
        actual_df.collect(),
        [
            ("7", i, *row[1:])
            for i, row in zip(shuffled_ids[11:], expected, strict=True)
        ],
    )
    rates = [
        fmean(row.predicted_spam for row in expected if row.spam is label)
        for label in (True, False)
    ]
    assert (
        f"spam prior {model.prior()}, recall {rates[0]}, false-positive rate {rates[1]}"
        in caplog.messages
    )


@pytest.mark.parametrize(
    ("sample", "min_recall", "max_blocked"),
    [("sf0.01", 0.75, 0.05), ("sf0.1", 0.85, 0.04)],
)
def test_tuned_classifier_meets_metric_thresholds_on_held_out_data(
    spark, sample, min_recall, max_blocked
):
    predictions = spam.tuned_spam_classifier(
        spark, get_sample_data_path(sample)
    ).collect()
    assert fmean(row.predicted_spam for row in predictions if row.spam) >= min_recall
    assert (
        fmean(row.predicted_spam for row in predictions if not row.spam) <= max_blocked
    )

    text_by_id = {
        row["message_id"]: row["v2"]
        for row in read_rows(get_sample_data_path(sample), "sms_messages")
    }
    scores_by_text = defaultdict(set)
    for row in predictions:
        scores_by_text[text_by_id[row.message_id]].add(row.score)
    assert len(predictions) == len(text_by_id) - int(len(text_by_id) * 0.7)
    assert all(
        len(scores) == 1 and math.isfinite(min(scores))
        for scores in scores_by_text.values()
    )


def test_tuned_scores_are_independent_of_broadcast_limit(spark, awkward):
    expected = sorted(spam.tuned_spam_classifier(spark, awkward).collect())
    with settings(spark, {BROADCAST_BYTES_CONFIG_KEY: 300}):
        assert sorted(spam.tuned_spam_classifier(spark, awkward).collect()) == expected


def test_held_out_labels_do_not_leak_into_tuned_classifier(spark, awkward, tmp_path):
    expected = spam.tuned_spam_classifier(spark, awkward).drop("spam").collect()
    held_out_ids = {row.message_id for row in expected}
    rows = [
        row | {"v1": "spam"} if row["message_id"] in held_out_ids else row
        for row in read_rows(awkward, "sms_messages")
    ]
    assert_same_rows(
        spam.tuned_spam_classifier(spark, write_tables(tmp_path, sms_messages=rows))
        .drop("spam")
        .collect(),
        expected,
    )
