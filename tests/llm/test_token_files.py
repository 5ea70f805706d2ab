"""Tests for token files: lossless round trips and exact byte layout."""

import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from riskframe.llm import queries, stream_vbyte
from riskframe.llm.ragged import Ragged, lengths_to_bounds
from riskframe.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    WORD_TOKENIZER_PATH,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    sample_rows,
)
from tests.support import assert_same_rows, read_rows, get_sample_data_path, settings


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_stream_vbyte_encodes_expected_bytes():
    values = np.array([1, 0x100, 0x10000, 0x1000000, 0xFFFF, 7])
    control, data = stream_vbyte.encode(Ragged(values, np.array([0, 5, 6])))
    assert control.to_binary().to_pylist() == [bytes([0b11100100, 0b01]), b"\0"]
    assert data.to_binary().to_pylist() == [
        bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 255]),
        b"\7",
    ]


def test_stream_vbyte_round_trip_across_byte_widths_and_row_lengths():
    lengths = np.array([0, 1, 2, 3, 4, 5, 0, 0, 8, 1000, 0])
    boundary_values = [0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1]
    rows = Ragged(
        np.random.default_rng(0).choice(boundary_values, lengths.sum()),
        lengths_to_bounds(lengths),
    )
    control, data = stream_vbyte.encode(rows)
    decoded = stream_vbyte.decode(control.values, data.values, lengths)
    assert decoded.to_lists().to_pylist() == rows.to_lists().to_pylist()


def test_round_trip_on_sample_data(spark):
    docs = read_rows(get_sample_data_path("sf0.001"), "documents")
    rows = sorted(
        (row["doc_id"], [*encode_with_reference_tokenizer(row["text"]), 1])
        for row in docs
    )
    offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, ids in rows
    ]
    assert_same_rows(
        queries.token_file_round_trip(spark, get_sample_data_path("sf0.001")).collect(),
        expected,
    )


def test_edge_cases_round_trip_across_multiple_shards(spark, tmp_path):
    rows = make_edge_case_rows() + sample_rows()[:50]
    output_dir = tmp_path / "token files"
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    with settings(spark, small_batch_conf):
        manifest_df = write_token_files(
            documents(spark, rows),
            str(output_dir),
            WORD_TOKENIZER_PATH,
            70_000,
            shard_bytes=5000,
        )
    assert manifest_df.count() == len(list(output_dir.glob("shards/*.svb"))) > 8

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    encoded = [
        (doc_id, [*encode_with_reference_tokenizer(text), 70_000])
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, bytes(row.ids)) for row in actual],
        [(doc_id, pack_token_ids(ids)) for doc_id, ids in encoded],
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    counts = Counter(token for _, ids in encoded for token in ids)
    assert (output_dir / "ranks.u32").read_bytes() == pack_token_ids(
        sorted(counts, key=lambda token: (-counts[token], token))
    )


def test_ignores_orphaned_shards_and_detects_corruption(spark, tmp_path):
    docs_df = documents(spark, [(1, "some words")])
    write_token_files(docs_df, str(tmp_path), WORD_TOKENIZER_PATH, 1)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), WORD_TOKENIZER_PATH, 1)

    [shard] = tmp_path.glob("shards/*.svb")
    # Simulate an orphaned shard from a lost task, then corrupt the committed shard.
    shard.with_name("00000000-000000-lost.svb").write_bytes(shard.read_bytes())
    assert read_token_files(spark, str(tmp_path)).count() == 1
    shard.write_bytes(shard.read_bytes()[:-1] + b"\xff")
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert not write_token_files(
        documents(spark, []), str(tmp_path), WORD_TOKENIZER_PATH, 1
    ).collect()
    assert not read_token_files(spark, str(tmp_path)).collect()
