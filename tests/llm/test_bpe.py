"""Tests that byte-level BPE matches tiktoken and round-trips exactly."""

from hashlib import sha256
from itertools import product
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col

from riskframe.llm import bpe, queries
from riskframe.llm.merge_replay import Merges, replay
from riskframe.llm.ragged import Ragged
from riskframe.llm.tokenizer_files import read_ranks
from tests.llm.corpora import (
    BYTE_RANKS_PATH,
    documents,
    make_edge_case_rows,
    generate_random_texts,
)
from tests.support import assert_same_rows, frame, read_rows, get_sample_data_path


@pytest.fixture(scope="module")
def library():
    ranks = {token: rank for rank, token in enumerate(read_ranks(BYTE_RANKS_PATH))}
    return tiktoken.Encoding(
        "tests", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_naive_bpe(word, ranks):
    parts = [bytes([byte]) for byte in word]
    while pairs := [
        (ranks[pair], pos)
        for pos in range(len(parts) - 1)
        if (pair := parts[pos] + parts[pos + 1]) in ranks
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("seed", range(8))
def test_replay_matches_naive_bpe_with_shuffled_ranks(seed):
    rng = Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for length in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 40)
    words = [bytes(rng.choices(b"aab", k=rng.randrange(25))) for _ in range(500)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    replayed = replay(Merges(tokens), Ragged.from_binary(pa.array(words)))
    assert replayed.to_lists().to_pylist() == [
        encode_naive_bpe(word, ranks) for word in words
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2000, 0])
def test_edge_cases_match_tiktoken_for_any_broadcast_limit(
    spark, library, broadcast_bytes
):
    vocab_sample_text = " ".join(
        token.decode(errors="ignore") for token in read_ranks(BYTE_RANKS_PATH)[::25]
    )
    rows = [
        *make_edge_case_rows(),
        *enumerate(generate_random_texts(500)),
        (-1, vocab_sample_text),
    ]
    encoded = bpe.encode_documents(
        documents(spark, rows), BYTE_RANKS_PATH, broadcast_bytes=broadcast_bytes
    )
    result = encoded.withColumn(
        "text", bpe.decode(col("ids"), BYTE_RANKS_PATH).cast("string")
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(result.collect(), expected)


def test_round_trip_matches_tiktoken_on_sample_data(spark, library):
    expected = []
    for row in read_rows(get_sample_data_path("sf0.001"), "documents"):
        ids = library.encode_ordinary(row["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(
        queries.byte_pair_round_trip(spark, get_sample_data_path("sf0.001")).collect(),
        expected,
    )


def test_decode_preserves_null_and_rejects_unknown_ids(spark):
    ids_df = frame(spark, "ids array<int>", [(None,), ([],), ([0, 1],)])
    assert [
        row[0]
        for row in ids_df.select(bpe.decode(col("ids"), BYTE_RANKS_PATH)).collect()
    ] == [None, b"", b'!"']
    with pytest.raises(Exception, match="out of bounds"):
        frame(spark, "ids array<int>", [([10**6],)]).select(
            bpe.decode(col("ids"), BYTE_RANKS_PATH)
        ).collect()


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encodes_corpus_without_tokens(spark, rows):
    assert_same_rows(
        bpe.encode_documents(documents(spark, rows), BYTE_RANKS_PATH).collect(),
        [(1, [])] * len(rows),
    )
