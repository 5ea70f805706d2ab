"""Tests for language model scoring: counts vs. brute force, and evaluation on held-out text."""

import math
import pickle
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod

from riskframe.llm import queries
from riskframe.llm.lm_scoring import ModelSize, score_documents
from riskframe.llm.maxent import MaxEnt
from riskframe.llm.ragged import Ragged
from tests.llm.corpora import (
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    sample_rows,
)
from tests.support import assert_same_rows, read_rows, get_sample_data_path, settings

SMALL_MODEL_SIZE = ModelSize(words=300, hash_bits=12, phases=2)


def compute_expected_unigram_scores(rows, is_train):
    tokenized_docs = [[*split_lowercase_words(text), None] for _, text in rows]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs, strict=True)
        if is_train(row[0])
        for token in tokens
    )
    n_train_tokens = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            n_train_tokens,
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs, strict=True)
    ]


@pytest.mark.parametrize("n_words", [1, 2, 16, 17, 400])
def test_probabilities_start_as_unigrams_and_always_sum_to_one(n_words):
    rng = np.random.default_rng(n_words)
    word_counts = rng.integers(1, 1000, n_words)
    model = MaxEnt.untrained(word_counts, hash_bits=8)
    continuations = Ragged(
        np.ravel([[0, n_words - 1, 0, word] for word in range(n_words)]),
        4 * np.arange(n_words + 1),
    )
    assert np.exp(model.log_probabilities(continuations)[3::4]) == pytest.approx(
        word_counts / word_counts.sum(), rel=1e-5
    )
    model.learn(Ragged(rng.integers(n_words, size=20_000), np.array([0, 7, 20_000])))
    assert np.exp(model.log_probabilities(continuations)[3::4]).sum() == pytest.approx(
        1, rel=1e-5
    )


def test_grouped_word_probabilities_start_as_unigrams_and_always_sum_to_one():
    word_counts = np.array([900, 40, 7, 3, 2])
    group_sizes = np.array([1, 0, 16, 35, 4096 + 300])
    model = MaxEnt.untrained(word_counts, 8, group_sizes)
    n_words = group_sizes.sum()
    continuations = Ragged(
        np.ravel([[60, word] for word in range(n_words)]), 2 * np.arange(n_words + 1)
    )
    unigram_probs = np.repeat(word_counts, group_sizes) / (word_counts @ group_sizes)
    assert np.exp(model.log_probabilities(continuations)[1::2]) == pytest.approx(
        unigram_probs, rel=1e-5
    )
    model.learn(Ragged(np.tile([60, 3000], 50), 2 * np.arange(51)))
    trained_probs = np.exp(model.log_probabilities(continuations)[1::2])
    assert trained_probs.sum() == pytest.approx(1, rel=1e-5)
    assert trained_probs.argmax() == 3000


def test_skip_gram_features_capture_non_adjacent_dependencies():
    rng = np.random.default_rng(0)
    words = rng.integers(16, size=(41_000, 4))
    words[:, 3] = words[:, 0]
    model = MaxEnt.untrained(np.ones(16), hash_bits=12)
    model.learn(Ragged(words[1000:].ravel(), 4 * np.arange(40_001)))
    held_out_probs = np.exp(
        model.log_probabilities(Ragged(words[:1000].ravel(), 4 * np.arange(1001)))
    )
    assert held_out_probs[3::4].mean() > 0.5
    assert held_out_probs[0::4].mean() == pytest.approx(1 / 16, rel=0.1)


def test_broadcast_model_copy_has_canonical_dtypes_for_fast_numpy_scatter():
    unpickled_model = pickle.loads(
        pickle.dumps(
            MaxEnt.untrained(np.ones(40), hash_bits=8), pickle.HIGHEST_PROTOCOL
        )
    )
    model = unpickled_model.copy()
    assert model.weights.dtype is np.dtype(np.float32)
    assert model.precision.dtype is np.dtype(np.float64)
    assert not np.shares_memory(model.precision, unpickled_model.precision)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 3000, 0])
def test_counts_and_base_scores_are_exact_for_any_broadcast_limit(
    spark, broadcast_bytes
):
    rows = make_edge_case_rows() + sample_rows()[:30]
    model_size = ModelSize(50, 8, 1, broadcast_bytes)
    scored_rows = score_documents(
        documents(spark, rows), pmod("doc_id", 4) != 1, model_size
    ).collect()
    expected = compute_expected_unigram_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 4 != 1
    )
    assert_same_rows([row[:5] for row in scored_rows], expected)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_model_beats_unigram_baseline_on_held_out_documents(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(get_sample_data_path("sf0.01"), "documents")
    ]
    scored_rows = queries.language_model_scores(
        spark, get_sample_data_path("sf0.01")
    ).collect()
    expected = compute_expected_unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    assert_same_rows([(row.doc_id, *row[2:6]) for row in scored_rows], expected)
    held_out = [row for row in scored_rows if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.1
    )


def test_word_order_affects_score_after_merging_shards(spark):
    rng = Random(1)
    cycle = [f"w{n}" for n in range(200)] * 20
    rows = [(n, " ".join(cycle[rng.randrange(200) :])) for n in range(450)]
    rows += [(-1, " ".join(cycle[:400])), (-2, " ".join(rng.sample(cycle[:400], 400)))]
    scored_df = score_documents(
        documents(spark, rows), col("doc_id") >= 0, SMALL_MODEL_SIZE
    )
    shuffled, in_order = sorted(scored_df.filter("doc_id < 0").collect())
    assert shuffled.base_score == pytest.approx(in_order.base_score)
    assert shuffled.score < in_order.base_score < 10 * in_order.score


def test_learns_rare_words_as_context_and_target_in_large_vocabulary(spark):
    frequent_words_text = " ".join(f"w{n}" for n in range(70_000))
    rows = list(
        enumerate([frequent_words_text] * 9 + [f"a{n} b{n}" for n in range(64)] * 8)
    )
    rows += [(-1, "a1 b1"), (-2, "b1 a1"), (-3, "a2 b1"), (-4, "a1 b2")]
    scored_df = score_documents(documents(spark, rows), col("doc_id") >= 0)
    *unseen_bigrams, seen_bigram = sorted(scored_df.filter("doc_id < 0").collect())
    for unseen_bigram in unseen_bigrams:
        assert unseen_bigram.base_score == pytest.approx(seen_bigram.base_score)
        assert unseen_bigram.score < seen_bigram.score - 0.1


def test_scores_are_independent_of_broadcast_limit(spark):
    docs_df = documents(spark, make_edge_case_rows() + sample_rows()[:30])
    is_train = pmod("doc_id", 4) != 1
    joined_df, broadcast_df = (
        score_documents(docs_df, is_train, ModelSize(300, 12, 1, broadcast_bytes))
        for broadcast_bytes in (1000, 1 << 20)
    )
    assert_same_rows(joined_df.collect(), broadcast_df.collect())


def test_scores_are_independent_of_held_out_text_and_partitioning(spark):
    rows = sample_rows()[:60]
    is_train = col("doc_id") >= 1000
    expected = score_documents(
        documents(spark, rows), is_train, SMALL_MODEL_SIZE
    ).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        scored_df = score_documents(
            documents(spark, [(1, "the " * 999), *rows[::-1]]).repartition(5),
            is_train,
            SMALL_MODEL_SIZE,
        )
        assert_same_rows(scored_df.filter(is_train).collect(), expected)


def test_empty_training_set_or_empty_input(spark):
    scored_df = score_documents(
        documents(spark, [(1, "a b")]), lit(False), SMALL_MODEL_SIZE
    )
    assert_same_rows(scored_df.collect(), [(1, 3, 0, 0, 0.0, 0.0)])
    assert not score_documents(documents(spark, []), size=SMALL_MODEL_SIZE).collect()
