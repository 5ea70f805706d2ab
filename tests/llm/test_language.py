"""Tests for language identification: forward algorithm vs. brute force, held-out accuracy and edge cases."""

import math
import zlib
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from riskframe.errors import DataError
from riskframe.llm import language, queries
from riskframe.llm.lattice import PieceTrie, build_lattices
from tests.llm.corpora import BYTE_RANKS_PATH, documents, make_edge_case_rows
from tests.support import get_executed_plan, read_rows, get_sample_data_path

VOCAB = [b"a", b"b", b"\xff", b"ab", b"ba", b"aa", b"abab", b"b\xffa"]
WORDS = [b"a", b"abab", b"aaaaaaa", b"bab\xffababa", b"bb"]
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCAB):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, "the dog and the house", "en"),
        (2, "der Hund und das Haus", "de"),
        (3, None, "de"),
        (None, "", "en"),
        (4, "le chien", None),
    ]
    return language.fit_language_model(
        documents(spark, rows, LABELLED_SCHEMA), BYTE_RANKS_PATH
    )


def test_forward_algorithm_sums_over_all_segmentations():
    probs = np.random.default_rng(1).dirichlet(np.ones(len(VOCAB)), size=2).T
    [(_, lattice)] = build_lattices(PieceTrie(VOCAB), pa.array(WORDS))
    expected = [
        sum(probs[pieces].prod(axis=0) for pieces in enumerate_segmentations(word))
        for word in WORDS
    ]
    assert np.exp(lattice.log_likelihoods(np.log(probs))) == pytest.approx(
        np.array(expected)
    )


def test_expected_piece_counts_match_brute_force():
    probs = np.random.default_rng(2).dirichlet(np.ones(len(VOCAB)))
    expected = np.zeros(len(VOCAB))
    for word in WORDS:
        word_prob = sum(
            probs[pieces].prod() for pieces in enumerate_segmentations(word)
        )
        for pieces in enumerate_segmentations(word):
            np.add.at(expected, pieces, probs[pieces].prod() / word_prob)
    [(_, lattice)] = build_lattices(PieceTrie(VOCAB), pa.array(WORDS))
    assert np.bincount(
        lattice.pieces, lattice.arc_posteriors(np.log(probs))
    ) == pytest.approx(expected)


def test_accuracy_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_rows(get_sample_data_path("sf0.01"), "documents")
    }
    rows = queries.language_id(spark, get_sample_data_path("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        >= 0.97
    )


def test_piece_probabilities_sum_to_one_per_language(model):
    assert model.languages == ["de", "en"]
    assert np.exp(model.log_probs).sum(axis=0) == pytest.approx([1, 1])


def test_identify_language_handles_edge_cases(spark, model):
    rows = [(n, text) for n, (_, text) in enumerate(make_edge_case_rows())]
    for row in language.identify_language(documents(spark, rows), model).collect():
        if any(map(str.isalpha, rows[row.doc_id][1] or "")):
            assert row.lang_pred in model.languages and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    predictions = language.identify_language(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )


def test_prediction_uses_full_text(spark, model):
    text = "the dog " * 20_000 + "der Hund und das Haus " * 40_000
    assert (
        language.identify_language(documents(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "de"
    )


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    docs_df = documents(spark, [(1, "same", "y"), (2, "same", "x")], LABELLED_SCHEMA)
    tied_model = language.fit_language_model(docs_df, BYTE_RANKS_PATH, iterations=1)
    assert {
        row[1:] for row in language.identify_language(docs_df, tied_model).collect()
    } == {("x", 0.5)}
    assert language.filter_by_language(docs_df, tied_model).isEmpty()


def test_filter_preserves_columns_and_scores_each_row_once(spark, model):
    docs_df = documents(
        spark, [(1, "the house"), (2, "das Haus"), (3, "404"), (4, None)]
    )
    filtered_df = language.filter_by_language(docs_df, model)
    assert filtered_df.collect() == docs_df.collect()[:2]
    assert get_executed_plan(filtered_df).count("run(") == 1
    assert (
        language.filter_by_language(docs_df, model, languages=["de"]).collect()
        == docs_df.collect()[1:2]
    )


def test_fit_downsamples_large_languages_and_preserves_priors(spark):
    rows = [
        (n, f"{'abcdefghijklmnopqrstuvwxyz'[n % 26] * 3}", "big") for n in range(26)
    ] + [(99, "kleine", "small")]
    sampled_model = language.fit_language_model(
        documents(spark, rows, LABELLED_SCHEMA),
        BYTE_RANKS_PATH,
        docs_per_language=5,
        iterations=1,
    )
    is_likely = sampled_model.log_likelihoods(
        pa.array([text for _, text, _ in rows[:26]])
    )[:, 0] > math.log(1e-6)
    assert 1 <= is_likely.sum() <= 10
    assert np.exp(sampled_model.log_priors) == pytest.approx([26 / 27, 1 / 27])


def test_unlabelled_or_empty_input(spark, model):
    unlabelled_df = documents(
        spark, [(1, "words", None), (2, "", None)], LABELLED_SCHEMA
    )
    empty_model = language.fit_language_model(unlabelled_df, BYTE_RANKS_PATH)
    assert {
        row[1:]
        for row in language.identify_language(unlabelled_df, empty_model).collect()
    } == {("und", 0)}
    assert [
        row.doc_id
        for row in language.filter_by_language(unlabelled_df, empty_model).collect()
    ] == [1]
    assert not language.identify_language(documents(spark, []), model).collect()


def test_fit_rejects_high_cardinality_labels(spark):
    with pytest.raises(DataError, match="different values"):
        language.fit_language_model(
            documents(spark, [(n, "x", str(n)) for n in range(300)], LABELLED_SCHEMA),
            BYTE_RANKS_PATH,
        )
