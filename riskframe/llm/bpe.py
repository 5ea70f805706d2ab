"""Byte-level BPE: corpus encoding by merge replay, and decoding.

Merges are never applied per document. The first pass counts the distinct words in the corpus. Frequent words,
which make up nearly all of the text, are encoded once with ``merge_replay`` and their ids are broadcast.
Rare words gain little from caching, so the second pass encodes them per batch, across thousands of documents
at a time. Neither text nor ids are shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from riskframe.llm import vocabulary
from riskframe.llm.merge_replay import Merges, replay
from riskframe.llm.ragged import Ragged
from riskframe.llm.tasks import (
    Columns,
    arrow_column,
    select_document_texts,
    map_batches,
)
from riskframe.llm.tokenizer_files import read_ranks
from riskframe.llm.words import ChunkMapper, map_strings
from riskframe.sources.scratch import Staged

# The pre-tokenization regex that the public byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class _Vocabulary:
    def __init__(self, ranks_path: str, pattern: str) -> None:
        tokens = read_ranks(ranks_path)
        self.tokens = pa.array(tokens, pa.binary())
        self._merges = Merges(tokens)
        self.split = ChunkMapper(partial(_find_pattern_matches, pattern)).words

    def ids(self, words: pa.Array) -> pa.ListArray:
        """Encode words as token ids. An in-vocabulary word maps to its own id, even if no merges produce it."""
        direct_ids = (
            pc.index_in(words.cast(pa.binary()), self.tokens).fill_null(-1).to_numpy()
        )
        merged_ids = replay(
            self._merges, Ragged.from_binary(words.filter(direct_ids < 0))
        )
        singleton_ids = Ragged(
            np.arange(self._merges.size, dtype=np.int32),
            np.arange(self._merges.size + 1),
        )
        return _merge_known_and_new(
            direct_ids, singleton_ids.to_lists(), merged_ids.to_lists()
        )


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    broadcast_bytes: int = vocabulary.BROADCAST_BYTES,
    decode_again: bool = False,
) -> DataFrame:
    """Return ``(doc_id, ids)`` for every row, matching tiktoken's output for these ranks without special tokens.

    ``decode_again`` adds a ``decoded`` column with the decoded bytes, avoiding a second round trip to Python.

    Null or empty text gives an empty id array. Duplicate rows are preserved, other columns are ignored, and
    empty input gives empty output. The broadcast words are sized to fit in ``broadcast_bytes``, and no word
    has more ids than bytes. The limit does not affect the resulting ids.
    """
    sc = docs.sparkSession.sparkContext
    texts_df = select_document_texts(docs)
    shared = sc.broadcast(_Vocabulary(ranks_path, pattern))
    with Staged(
        vocabulary.count_words(texts_df, lambda batch: shared.value.split(batch))
    ) as word_counts:
        frequent_df, _ = vocabulary.split_by_frequency(
            word_counts.frame, broadcast_bytes
        )
        word_ids = arrow_column(
            lambda words: shared.value.ids(words), col("word"), "array<int>"
        )
        replayed = sc.broadcast(
            frequent_df.select("word", word_ids.alias("ids")).toArrow().combine_chunks()
        )
    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if decode_again else ""
    )
    return map_batches(
        texts_df, partial(_encode_batch, shared, replayed, decode_again), schema
    )


def decode(ids: Column, ranks_path: str) -> Column:
    """Decode arrays of token ids to bytes. Nulls propagate, and an out-of-vocabulary id fails the job."""
    tokens_bc = SparkSession.active().sparkContext.broadcast(
        pa.array(read_ranks(ranks_path), pa.binary())
    )
    return arrow_column(
        lambda id_lists: _decode_ids(tokens_bc.value, id_lists), ids, "binary"
    )


def _find_pattern_matches(pattern: str, chunks: pa.Array) -> pa.ListArray:
    # Python's re module does not support \p{L}. This engine does, and uses the same Unicode version as tiktoken.
    pre_tokenize = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
    return map_strings(
        lambda chunk: [match for match, _ in pre_tokenize(chunk)],
        chunks,
        pa.list_(pa.string()),
    )


def _encode_batch(
    shared: Broadcast, replayed: Broadcast, decode_again: bool, batch: pa.RecordBatch
) -> Columns:
    words = shared.value.split(batch["text"])
    indices = vocabulary.lookup_word_indices(words, replayed.value)
    rare_ids = shared.value.ids(words.distinct.filter(indices < 0))
    word_ids = _merge_known_and_new(
        indices, replayed.value["ids"].combine_chunks(), rare_ids
    )
    ids = words.codes.expand(Ragged.from_lists(word_ids)).to_lists()
    decoded = {"decoded": _decode_ids(shared.value.tokens, ids)} if decode_again else {}
    return {"doc_id": batch["doc_id"], "ids": ids, **decoded}


def _merge_known_and_new(
    indices: np.ndarray, known: pa.ListArray, new: pa.ListArray
) -> pa.ListArray:
    """Look up each index in ``known``, filling negative indices with successive lists from ``new``."""
    is_new = indices < 0
    combined = pa.concat_arrays([known.take(indices[~is_new]).cast(new.type), new])
    return combined.take(
        np.where(is_new, (~is_new).sum() + np.cumsum(is_new), np.cumsum(~is_new)) - 1
    )


def _decode_ids(tokens: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    rows = Ragged.from_lists(ids)
    decoded = Ragged.from_binary(tokens.take(rows.values))
    return pc.if_else(
        ids.is_valid(),
        Ragged(decoded.values, decoded.bounds[rows.bounds]).to_binary(),
        None,
    )
