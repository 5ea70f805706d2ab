"""Tests for the text splitting and word caching helpers, validated against reference implementations."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from riskframe.llm.tasks import BATCH_BYTES, map_batches
from riskframe.llm.tokenizer_files import Encoder, resolve_tokenizer_path
from riskframe.llm.words import ChunkMapper, WordCache, split_chunks, split_words
from tests.llm.corpora import (
    BYTE_TOKENIZER_PATH,
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER_PATH,
    encode_with_reference_tokenizer,
    split_lowercase_words,
    generate_random_texts,
)

TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + generate_random_texts(3000)


def decode_words(words):
    return [
        words.distinct.take(codes.values).to_pylist()
        for codes in words.codes.to_lists()
    ]


def test_words_are_split_on_ascii_whitespace():
    expected = [
        list(map(bytes.decode, split_lowercase_words(text))) for text in TEXTS[3:]
    ]
    assert decode_words(split_words(pa.array(TEXTS)[3:])) == expected


def test_split_chunks_is_lossless():
    assert [
        "".join(chunks) for chunks in decode_words(split_chunks(pa.array(TEXTS)[3:]))
    ] == TEXTS[3:]


@pytest.mark.parametrize("path", [WORD_TOKENIZER_PATH, BYTE_TOKENIZER_PATH])
def test_per_word_encoding_matches_reference_tokenizer(path):
    encoder = Encoder(path, end_id=7)
    for texts in ([""], TEXTS[:2000], TEXTS[1000:]):
        assert encoder(pa.array(texts)).to_lists().to_pylist() == [
            [*encode_with_reference_tokenizer(text, path), 7] for text in texts
        ]


def test_chunk_mapper_falls_back_to_full_text_for_cross_chunk_functions():
    lines = ChunkMapper(lambda texts: pc.split_pattern(texts, "\n")).words(
        pa.array(["a b\nc"])
    )
    assert decode_words(lines) == [["a b", "c"]]


def test_word_cache_respects_size_limit_and_retains_hot_entries():
    cache_misses = []

    def tracked_upper(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = WordCache(tracked_upper, max_bytes=200)
    for n in range(100):
        assert cache(pa.array([f"rare{n}", "common"])).to_pylist() == [
            f"RARE{n}",
            "COMMON",
        ]
    cache(pa.array([f"rare{n}" for n in range(100)]))
    assert cache_misses.count("common") == 1
    assert len(cache_misses) > 180


def test_map_batches_limits_batch_size(spark):
    texts_df = spark.range(40, numPartitions=1).selectExpr(
        f"repeat('x', if(id < 10, {BATCH_BYTES // 3}, 1)) AS text"
    )
    batch_sizes_df = map_batches(
        texts_df,
        lambda batch: {"rows": [len(batch)], "size": [batch.nbytes]},
        "rows long, size long",
    )
    assert sum(row.rows for row in batch_sizes_df.collect()) == 40
    assert max(row.size for row in batch_sizes_df.collect()) <= BATCH_BYTES


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("any.json")
