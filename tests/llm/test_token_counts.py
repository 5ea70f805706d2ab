"""Tests for token counts, validated against the reference tokenizer libraries."""

import pytest
from sentencepiece import SentencePieceProcessor

from riskframe.llm import queries
from riskframe.llm.token_counts import count_tokens
from riskframe.llm.tokenizer_files import resolve_tokenizer_path
from riskframe.llm.vocabulary import split_by_frequency
from tests.llm.corpora import (
    BYTE_TOKENIZER_PATH,
    WORD_TOKENIZER_PATH,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_random_texts,
)
from tests.support import assert_same_rows, frame, read_rows, get_sample_data_path


@pytest.mark.parametrize(
    ("path", "broadcast_bytes"),
    [
        (WORD_TOKENIZER_PATH, 1 << 20),
        (WORD_TOKENIZER_PATH, 0),
        (BYTE_TOKENIZER_PATH, 2000),
    ],
)
def test_edge_case_counts_match_reference_for_any_broadcast_limit(
    spark, path, broadcast_bytes
):
    rows = make_edge_case_rows() + list(enumerate(generate_random_texts(500)))
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode_with_reference_tokenizer(text, path)),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), path, broadcast_bytes).collect(), expected
    )


def test_counts_match_sentencepiece_library(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    reference_tokenizer = SentencePieceProcessor(model_file=path)
    rows = make_edge_case_rows() + list(
        enumerate(
            [*generate_random_texts(500), "<s>a</s> <unk>", "\u2581 a\u2581b \u2581"]
        )
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_tokenizer.encode(text or "")),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), path, broadcast_bytes=2000).collect(),
        expected,
    )


def test_counts_match_reference_on_sample_data(spark):
    counts = [
        (row, len(encode_with_reference_tokenizer(row["text"])))
        for row in read_rows(get_sample_data_path("sf0.001"), "documents")
    ]
    expected = [
        (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 2048)
        for row, n_tokens in counts
    ]
    assert_same_rows(
        queries.document_token_counts(spark, get_sample_data_path("sf0.001")).collect(),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_tokens(spark, rows):
    counts_df = count_tokens(documents(spark, rows), WORD_TOKENIZER_PATH)
    assert_same_rows(
        counts_df.collect(), [(doc_id, len(text or ""), 0) for doc_id, text in rows]
    )


def test_split_selects_most_frequent_words_within_broadcast_limit(spark):
    words_df = frame(
        spark,
        "word string, count long",
        [("a", 90), ("b", 40), ("c" * 100, 9), ("d", 1)],
    )
    frequent_df, rare_df = split_by_frequency(words_df, max_bytes=100)
    assert sorted(row.word for row in frequent_df.collect()) == ["a", "b"]
    assert rare_df.count() == 2
