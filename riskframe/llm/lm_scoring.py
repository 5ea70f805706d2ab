"""Score documents with a language model trained on the corpus itself.

1. Count the tokens in the training documents to build a unigram model with add-one smoothing.
2. Encode all documents as token ids. Every token seen in training has a unique id, its frequency rank. Ids of
   frequent tokens are broadcast, and the rest are resolved with a shuffle join.
3. Train the ``maxent`` model in phases, each on a disjoint subset of the training documents. Within a phase,
   each shard runs gradient updates from the same initial weights, and the updates are merged with a shuffle
   (McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron", 2010).
4. Broadcast the final, fixed-size weights and score every document.

Phase assignment, shard assignment and row order are derived from hashes of ``doc_id``, so scores do not
depend on input partitioning or task retries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from riskframe.llm import vocabulary
from riskframe.llm.groups import with_row_key
from riskframe.llm.maxent import BRANCHES, MaxEnt
from riskframe.llm.ragged import Ragged, list_bounds, run_bounds
from riskframe.llm.tasks import (
    Columns,
    select_document_texts,
    map_batches,
    map_partitions,
)
from riskframe.llm.words import Words, split_words
from riskframe.operators.ranking import global_rank
from riskframe.sources.scratch import Staged

# Words are never empty, so the empty string is safe to use as the end-of-sequence token.
_EOS_TOKEN = ""
_OOV_ID = 0
_HOLDOUT_PHASE = -1
# A phase with n times this many tokens uses sqrt(n) shards, so shard count and size both grow with the data.
_SHARD_UNIT_TOKENS = 200_000
_ROWS_PER_BLOCK = 256
_SHARD_UPDATE = np.dtype(
    [("row", "<u4"), ("precision", "<f4"), ("change", "<f2", BRANCHES)]
)
_MERGED_UPDATE = np.dtype(
    [("row", "<u4"), ("precision", "<f8"), ("change", "<f4", BRANCHES)]
)


@dataclass(frozen=True)
class ModelSize:
    """Settings that control the model's memory footprint. None of them limits the vocabulary size.

    The class tree stores the ``words`` most frequent words individually and computes the paths of the rest. The
    weights use 256 * ``2 ** hash_bits`` bytes, which is 16 MiB by default.
    """

    words: int = 65_535
    hash_bits: int = 16
    phases: int = 3
    broadcast_bytes: int = vocabulary.BROADCAST_BYTES


def score_documents(
    docs: DataFrame, train_on: Column | None = None, size: ModelSize | None = None
) -> DataFrame:
    """Train on the rows where ``train_on`` is true (all rows by default), then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an EOS token is appended. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the text's log10 probability
    under the add-one unigram model (``base_score``) and under the trained model (``score``).

    Null or empty text yields only the EOS token. With no training rows, every token is out of vocabulary and
    both scores are 0. Duplicate rows are each trained on and scored. Extra columns are ignored, and empty input
    returns an empty DataFrame.
    """
    sc = docs.sparkSession.sparkContext
    size = size or ModelSize()
    train_phase = pmod(xxhash64("doc_id"), lit(size.phases))
    phase_col = when(
        lit(True) if train_on is None else train_on, train_phase
    ).otherwise(_HOLDOUT_PHASE)
    texts = select_document_texts(docs, phase_col.cast("int").alias("phase"))

    counts = Staged(
        vocabulary.count_words(texts.filter(col("phase") >= 0), _tokens),
        tokens=F.sum("count"),
    )
    train_tokens = counts.totals["tokens"] or 0
    model = _build_unigram_model(counts.frame, size)
    id_type = np.min_scalar_type(counts.rows)
    with counts:
        encoded = _encode(texts, counts, id_type, size.broadcast_bytes)

    n_shards = max(1, math.isqrt(train_tokens // size.phases // _SHARD_UNIT_TOKENS))
    for phase in range(size.phases):
        _train_phase(encoded.filter(col("phase") == phase), model, id_type, n_shards)

    unigram_log_probs = np.log(model.bundles.masses / (train_tokens + counts.rows + 1))
    score_fn = partial(
        _score_batches, sc.broadcast((model, unigram_log_probs)), id_type
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return map_partitions(encoded.select("doc_id", "ids"), score_fn, schema).select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _tokens(texts: pa.Array) -> Words:
    words = split_words(texts)
    vocab_with_eos = pa.concat_arrays(
        [words.distinct, pa.array([_EOS_TOKEN], words.distinct.type)]
    )
    return Words(vocab_with_eos, words.codes.append_to_each(len(words.distinct)))


def _build_unigram_model(counts: DataFrame, size: ModelSize) -> MaxEnt:
    """Build the unigram model from a histogram of word counts.

    Ids are frequency ranks, so the histogram determines every word's mass. It has fewer than sqrt(2 n) rows for
    n tokens.
    """
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    masses = histogram["count"].to_numpy() + 1
    n_words = histogram["words"].to_numpy()
    n_stored = np.diff(np.minimum(np.cumsum(n_words), size.words), prepend=0)
    stored = np.insert(np.repeat(masses, n_stored), _OOV_ID, 1)
    return MaxEnt.untrained(
        np.append(stored, masses),
        size.hash_bits,
        np.append(np.ones_like(stored), n_words - n_stored),
    )


def _encode(
    texts: DataFrame, counts: Staged, id_type: np.dtype, broadcast_bytes: int
) -> DataFrame:
    """Encode texts as token ids and return a staged DataFrame of ``doc_id``, ``phase`` and ``ids``."""
    frequent, rare = vocabulary.split_by_frequency(counts.frame, broadcast_bytes)
    frequent_vocab = (
        frequent.toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
        .select(["word"])
    )
    encode_fn = partial(
        _encode_batch,
        texts.sparkSession.sparkContext.broadcast(frequent_vocab),
        id_type,
    )
    schema = "doc_id long, phase int, ids binary"
    encoded = map_batches(
        texts, encode_fn, f"{schema}, rare array<struct<word: string, place: long>>"
    )
    if len(frequent_vocab) == counts.rows:
        return Staged(
            encoded.drop("rare"), partition_by="phase", compression="zstd"
        ).frame

    ranked = global_rank(rare, [col("count").desc(), col("word")], "rank")
    rare_ids = ranked.select(
        "word", (col("rank").cast("long") + len(frequent_vocab)).alias("id")
    )
    with Staged(with_row_key(encoded), compression="zstd") as partially_encoded:
        matched = partially_encoded.frame.select("row_key", inline("rare")).join(
            rare_ids, "word"
        )
        rare_ids_by_row = matched.groupBy("row_key").agg(
            collect_list(struct("place", "id")).alias("found")
        )
        joined = partially_encoded.frame.join(rare_ids_by_row, "row_key", "left")
        to_fill = joined.select(
            "doc_id", "phase", "ids", coalesce("found", array()).alias("found")
        )
        filled = map_batches(to_fill, partial(_fill_rare_token_ids, id_type), schema)
        return Staged(filled, partition_by="phase", compression="zstd").frame


def _encode_batch(
    commonest: Broadcast, id_type: np.dtype, batch: pa.RecordBatch
) -> Columns:
    """Encode a batch using the broadcast vocabulary.

    Tokens missing from ``commonest`` get the OOV id as a placeholder and are listed in ``rare`` with their positions.
    """
    tokens = _tokens(batch["text"])
    ids = tokens.codes.lookup(
        (vocabulary.lookup_word_indices(tokens, commonest.value) + 1).astype(id_type)
    )
    oov = np.flatnonzero(ids.values == _OOV_ID)
    bounds = np.searchsorted(oov, ids.bounds)
    positions = oov - np.repeat(ids.bounds[:-1], np.diff(bounds))
    entries = pa.StructArray.from_arrays(
        [tokens.distinct.take(tokens.codes.values[oov]), positions], ["word", "place"]
    )
    rare = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), entries)
    return {
        "doc_id": batch["doc_id"],
        "phase": batch["phase"],
        "ids": ids.to_binary(),
        "rare": rare,
    }


def _fill_rare_token_ids(id_type: np.dtype, batch: pa.RecordBatch) -> Columns:
    (values, bounds), rare_ids = (
        Ragged.from_binary(batch["ids"], id_type),
        batch["found"].flatten(),
    )
    values = values.copy()
    starts = np.repeat(bounds[:-1], np.diff(list_bounds(batch["found"])))
    values[starts + rare_ids.field("place").to_numpy()] = rare_ids.field(
        "id"
    ).to_numpy()
    return {
        "doc_id": batch["doc_id"],
        "phase": batch["phase"],
        "ids": Ragged(values, bounds).to_binary(),
    }


def _train_phase(
    encoded: DataFrame, model: MaxEnt, id_type: np.dtype, n_shards: int
) -> None:
    """Train the model in place for one phase. The driver collects at most one update per weight row."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)
    id_hash = xxhash64(lit("shard"), "doc_id")
    shards = encoded.select("doc_id", "ids").repartitionById(
        n_shards, pmod(id_hash, lit(n_shards)).cast("int")
    )
    sorted_shards = shards.sortWithinPartitions(id_hash, "ids").select("ids")
    updates = map_partitions(
        sorted_shards,
        partial(_train_shard, broadcast_model, id_type),
        "block int, updates binary",
    )
    merged = map_partitions(
        updates.repartition("block"),
        partial(_merge_updates, broadcast_model),
        "updates binary",
    ).toArrow()
    update = Ragged.from_binary(
        merged["updates"].combine_chunks(), _MERGED_UPDATE
    ).values
    model.weights[update["row"]] += update["change"]
    model.precision[update["row"]] += update["precision"]
    broadcast_model.destroy()


def _train_shard(
    shared: Broadcast, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Run one training pass over a shard and yield the deltas of the updated weight rows, grouped into blocks."""
    initial = shared.value
    model = initial.copy()
    for batch in batches:
        model.learn(Ragged.from_binary(batch["ids"], id_type))
    precision_delta = model.precision - initial.precision
    rows = np.flatnonzero(precision_delta)
    updates = np.rec.fromarrays(
        [rows, precision_delta[rows], model.weights[rows] - initial.weights[rows]],
        _SHARD_UPDATE,
    )
    block_bounds = run_bounds(rows // _ROWS_PER_BLOCK)
    yield {
        "block": rows[block_bounds[:-1]] // _ROWS_PER_BLOCK,
        "updates": Ragged(updates, block_bounds).to_binary(),
    }


def _merge_updates(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Merge shard updates, weighting each row's delta by that shard's precision for the row.

    As a result, deltas are averaged for rows that every shard updated often and summed for rarely updated rows.
    """
    prior_precision = shared.value.precision
    precision_delta = np.zeros(len(prior_precision))
    weighted_sum = np.zeros((len(prior_precision), BRANCHES))
    for block in (block for batch in batches for block in batch["updates"]):
        update = np.frombuffer(block.as_buffer(), _SHARD_UPDATE)
        precision_delta[update["row"]] += update["precision"]
        weighted_sum[update["row"]] += (
            prior_precision[update["row"]] + update["precision"]
        )[:, None] * update["change"]
    rows = np.flatnonzero(precision_delta)
    weight_delta = (
        weighted_sum[rows] / (prior_precision[rows] + precision_delta[rows])[:, None]
    )
    yield {
        "updates": [
            np.rec.fromarrays(
                [rows, precision_delta[rows], weight_delta], _MERGED_UPDATE
            ).tobytes()
        ]
    }


def _score_batches(
    shared: Broadcast, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Score each document as its unigram log10 probability plus the gain from conditioning on context."""
    trained_model, unigram_log_probs = shared.value
    model = trained_model.copy()
    for batch in batches:
        ids = Ragged.from_binary(batch["ids"], id_type)
        base_log_probs = unigram_log_probs.take(model.bundles.holding(ids.values))
        base_score = Ragged(base_log_probs, ids.bounds).sums() / math.log(10)
        context_gain = Ragged(
            model.log_probabilities(ids) - base_log_probs, ids.bounds
        ).sums() / math.log(10)
        yield {
            "doc_id": batch["doc_id"],
            "n_tokens": ids.lengths,
            "n_known": Ragged(ids.values != _OOV_ID, ids.bounds).sums(),
            "base_score": base_score,
            "score": base_score + context_gain,
        }
