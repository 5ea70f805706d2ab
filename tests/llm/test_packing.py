"""Tests for sequence packing: plans vs. exhaustive search and lower bounds, and layout round trips."""

import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest

from riskframe.errors import DataError
from riskframe.llm import configurations, packing, queries
from tests.llm.corpora import (
    WORD_TOKENIZER_PATH,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, read_rows, get_sample_data_path

PIECE_SCHEMA = "doc_id long, piece int, length long"


def build_length_histogram(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1)


def assert_covers_exactly(plan, demand):
    slot_counts = Counter()
    for lengths, n_sequences in plan.items():
        assert n_sequences > 0 and 0 < sum(lengths) < len(demand)
        slot_counts.update(
            {length: n_sequences * lengths.count(length) for length in set(lengths)}
        )
    assert [slot_counts[length] for length in range(len(demand))] == demand.tolist()


def compute_expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*encode_with_reference_tokenizer(text), 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def count_gapless_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (*offsets, sum(lengths)) == tuple(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_knapsack_matches_exhaustive_search():
    prices = np.array([0, 0, 1.1, 1.9, 0, 3.3, 2.0, 4.5, 0, 0, 0, 0, 0, 0])
    candidates = [
        lengths
        for n in range(7)
        for lengths in combinations_with_replacement([2, 3, 5, 6, 7], n)
    ]
    expected = [
        max(
            prices[list(lengths)].sum()
            for lengths in candidates
            if sum(lengths) <= capacity
        )
        for capacity in range(14)
    ]
    assert configurations.solve_knapsack(prices) == pytest.approx(expected)


def test_linear_program_beats_best_fit_decreasing():
    demand = (
        build_length_histogram([51, 26, 23] * 6 + [27, 27, 23, 23] * 3, 100) * 10**9
    )
    plan = configurations.plan_sequences(demand)
    assert_covers_exactly(plan, demand)
    assert configurations.best_fit_decreasing(demand).total() == 11 * 10**9
    assert plan.total() <= 9.1 * 10**9


@pytest.mark.parametrize(
    ("low", "high", "slack"),
    [(1, 256, 1.01), (50, 110, 1.005), (129, 257, 1), (1, 2, 1)],
)
def test_plan_covers_demand_and_is_near_lower_bound(low, high, slack):
    demand = build_length_histogram(
        np.random.default_rng(low).integers(low, high, 50_000), 256
    )
    plan = configurations.plan_sequences(demand)
    assert_covers_exactly(plan, demand)
    assert plan.total() <= slack * configurations.compute_lower_bound(demand)


def test_sample_data_packs_into_minimum_number_of_sequences(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(get_sample_data_path("sf0.001"), "documents")
    ]
    pieces = queries.packed_pieces(spark, get_sample_data_path("sf0.001")).collect()
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in compute_expected_pieces(rows, 2048)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert count_gapless_sequences(pieces, 2048) == -(
        -sum(piece.length for piece in pieces) // 2048
    )


def test_edge_cases_round_trip_through_packed_sequences(spark):
    rows = [*make_edge_case_rows(), (200, "a " * 63), (201, "a " * 64)]
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(
            documents(spark, rows), WORD_TOKENIZER_PATH, 0, capacity=64
        ),
        capacity=64,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(pieces, 64) == len(sequences)
    unpacked_pieces = [
        (*p[:4], bytes(sequences[p.sequence_id].ids[4 * p.offset :][: 4 * p.length]))
        for p in pieces
    ]
    assert_same_rows(unpacked_pieces, compute_expected_pieces(rows, 64))


def test_preserves_extra_columns_and_breaks_length_ties_by_doc_id(spark):
    packed_df = packing.pack_pieces(
        documents(spark, [(n, 0, 4) for n in (3, 1, 2)], PIECE_SCHEMA), capacity=4
    )
    expected = [(n, "extra", "extra", n - 1, 0) for n in (1, 2, 3)]
    assert_same_rows(
        packed_df.select("doc_id", "row", "rank", "sequence_id", "offset").collect(),
        expected,
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(DataError, match="3 pieces"):
        packing.pack_pieces(
            documents(
                spark, [(1, 0, None), (2, 0, 0), (3, 0, 5), (4, 0, 4)], PIECE_SCHEMA
            ),
            capacity=4,
        )


def test_empty_input(spark):
    assert not queries.build_packing_layout(documents(spark, [])).collect()
