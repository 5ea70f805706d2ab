"""Bin-pack documents into as few training sequences as possible, splitting only those longer than a sequence.

Only the histogram of piece lengths is collected to the driver, which uses ``configurations`` to plan how many
sequences get each combination of lengths. Each planned position is a slot. With pieces and slots both sorted by
length, the n-th piece maps to the n-th slot, so a single distributed ranking assigns every piece.
"""

from collections import Counter
from functools import partial
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    sort_array,
    struct,
)

from riskframe.errors import DataError
from riskframe.llm.configurations import Configuration, plan_sequences
from riskframe.llm.ragged import Ragged, lengths_to_bounds
from riskframe.llm.tasks import (
    Columns,
    arrow_column,
    select_document_texts,
    map_batches,
)
from riskframe.llm.tokenizer_files import Encoder
from riskframe.operators.ranking import global_rank
from riskframe.sources.scratch import Staged

SEQUENCE_TOKENS = 2048


class _Slots(NamedTuple):
    """Slot ranges sorted by length. Each covers one position across the consecutive sequences of a configuration."""

    first_slot: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, plan: Counter[Configuration]) -> Self:
        first_sequences = accumulate(plan.values(), initial=0)
        slot_ranges = sorted(
            (length, first_sequence, offset, n_sequences)
            for (lengths, n_sequences), first_sequence in zip(
                plan.items(), first_sequences, strict=False
            )
            for length, offset in zip(
                lengths, accumulate(lengths, initial=0), strict=False
            )
        )
        _, first_sequence, offset, n_sequences = (
            np.array(slot_ranges, np.int64).reshape(-1, 4).T
        )
        return cls(lengths_to_bounds(n_sequences), first_sequence, offset)

    def locate(self, slot_ids: pa.Array) -> pa.StructArray:
        range_indices = np.searchsorted(self.first_slot, slot_ids, "right") - 1
        sequence_ids = (
            self.first_sequence[range_indices]
            + slot_ids.to_numpy()
            - self.first_slot[range_indices]
        )
        return pa.StructArray.from_arrays(
            [sequence_ids, self.offset[range_indices]], ["sequence_id", "offset"]
        )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian unsigned 32-bit integers.
    Null or empty text yields one piece containing only ``end_id``. Duplicate rows each produce their own pieces,
    other columns are ignored, and empty input returns an empty DataFrame.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path, end_id))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        select_document_texts(docs), partial(_split_batch, encoder, capacity), schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    Requires ``doc_id``, ``piece`` and ``length``; ties on length are broken by ``doc_id`` and ``piece``. All columns
    are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows each get
    a slot, and empty input returns an empty DataFrame. Raises ``DataError`` if a length is null or outside the
    range 1 to ``capacity``.
    """
    is_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    rows_df = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), "length"
    )
    staged = Staged(rows_df, misfits=count_if(~is_valid_length))
    if staged.totals["misfits"]:
        raise DataError(
            f"{staged.totals['misfits']} pieces have no length from 1 to {capacity}"
        )

    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in staged.frame.groupBy("length").count().collect():
        length_counts[length] = count
    slots = pieces.sparkSession.sparkContext.broadcast(
        _Slots.of(plan_sequences(length_counts))
    )

    with staged:
        ranked_df = global_rank(
            staged.frame, ["length", "row.doc_id", "row.piece"], "rank"
        )
    placement = arrow_column(
        lambda ids: slots.value.locate(ids),
        col("rank") - 1,
        "sequence_id long, offset long",
    )
    return ranked_df.select("row", placement.alias("place")).select("row.*", "place.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with ``ids``, ``n_tokens``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _split_batch(encoder: Broadcast, capacity: int, batch: pa.RecordBatch) -> Columns:
    ids = encoder.value(batch["text"])
    n_pieces = -(-ids.lengths // capacity)
    doc_indices = Ragged(
        np.repeat(np.arange(ids.rows), n_pieces), lengths_to_bounds(n_pieces)
    )
    starts = capacity * doc_indices.places()
    pieces = Ragged(
        ids.values.astype("<u4"),
        np.append(ids.bounds[doc_indices.values] + starts, len(ids.values)),
    )
    return {
        "doc_id": batch["doc_id"].take(doc_indices.values),
        "piece": doc_indices.places(),
        "start": starts,
        "length": pieces.lengths,
        "ids": pieces.to_binary(),
    }
