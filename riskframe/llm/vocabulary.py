"""Build a vocabulary table, which grows with the corpus, and join documents to it.

Word frequencies are so skewed that a bounded number of words accounts for nearly all occurrences. Those are
broadcast and joined map-side, which also removes every hot key from the shuffle. Only occurrences of
the remaining rare words are shuffled.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, log2, octet_length

from riskframe.llm.ragged import Ragged, lengths_to_bounds
from riskframe.llm.tasks import Columns, map_batches
from riskframe.llm.words import Words

BROADCAST_BYTES = 16 << 20
RARE_WORDS_SCHEMA = "rare array<struct<word: string, times: long>>"

_BYTES_PER_ENTRY = 16


def count_words(texts: DataFrame, tokenize: Callable[[pa.Array], Words]) -> DataFrame:
    """Return ``(word, count)`` for the ``text`` column. Each task shuffles one row per distinct word."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenize(batch["text"])
        return {"word": words.distinct, "count": words.counts()}

    partial_counts = map_batches(
        texts.select("text"), count_batch, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def split_by_frequency(words: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Split a vocabulary table into the most frequent words that fit in ``max_bytes`` and the remainder."""
    bucket = floor(8 * log2("count"))
    # Eight buckets for each doubling of a 64-bit count: at most 505 rows are collected.
    bucket_sizes = (
        words.groupBy(bucket)
        .agg(F.sum(octet_length("word") + _BYTES_PER_ENTRY))
        .collect()
    )
    remaining_bytes, cutoff_bucket = max_bytes, -1
    for bucket_id, size in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= size
        if remaining_bytes < 0:
            cutoff_bucket = bucket_id
            break
    return words.filter(bucket > cutoff_bucket), words.filter(bucket <= cutoff_bucket)


def lookup_word_indices(words: Words, frequent_words: pa.Table) -> np.ndarray:
    """Return each distinct word's row index in ``frequent_words``, or -1 for a rare word."""
    return pc.index_in(words.distinct, frequent_words["word"]).fill_null(-1).to_numpy()


def sum_frequent_word_weights(
    words: Words, word_indices: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Join each text's word frequencies to the ``weights`` of the frequent words.

    Return each text's sum of weight times frequency, and its unmatched words in ``RARE_WORDS_SCHEMA`` format.
    """
    codes, counts = words.frequencies()
    weight_indices = word_indices[codes.values]
    totals = Ragged(np.append(weights, 0)[weight_indices] * counts, codes.bounds).sums()
    is_rare = weight_indices < 0
    entries = pa.StructArray.from_arrays(
        [words.distinct.take(codes.values[is_rare]), counts[is_rare]], ["word", "times"]
    )
    return totals, pa.ListArray.from_arrays(
        pa.array(lengths_to_bounds(is_rare)[codes.bounds], pa.int32()), entries
    )


def sum_rare_word_weights(
    df: DataFrame, rare_words: DataFrame, **weights: Column
) -> DataFrame:
    """Sum each weight times word frequency per ``row_key``, omitting rows with no match in ``rare_words``."""
    matched_df = df.select("row_key", inline("rare")).join(rare_words, "word")
    return matched_df.groupBy("row_key").agg(
        *[F.sum(col("times") * weight).alias(name) for name, weight in weights.items()]
    )
