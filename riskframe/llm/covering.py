"""Covering locality-sensitive hashing (LSH) for connecting 64-bit fingerprints within a Hamming radius.

Based on Pagh, "Locality-sensitive Hashing without False Negatives" (2016). For radius r, every bit position
is assigned a non-zero vector of r + 1 bits, and there is one mask for each non-zero vector v: the positions
whose vector has an odd dot product with v. The vectors of any r positions are all orthogonal to some v, whose
mask therefore excludes them. So two fingerprints within the radius always collide under at least one mask.

A bucket holds the fingerprints that collide under one mask. Skewed buckets are split recursively with covering
masks over their free bits, which also introduces no false negatives. The remaining buckets are compared
pairwise within a task, which emits only a spanning forest of the matching pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    xxhash64,
)

from riskframe.llm.ragged import run_bounds
from riskframe.llm.tasks import Columns, map_partitions
from riskframe.operators.relational import union_by_name
from riskframe.sources.scratch import Staged, materialize
from riskframe.sources.tables import create_report_df

MAX_BUCKET = 2048

# Expected number of rows sampled from a maximum-size bucket during skew detection.
_BUCKET_SAMPLE_SIZE = 64
_MAX_BROADCAST_BUCKETS = 1_000_000
_BUCKET_KEYS = ["mask", "bits"]


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build masks that all include ``fixed_mask``, such that any ``radius`` other bits are disjoint from some mask."""
    vectors = range(1, 2 << radius)
    # Unit vectors first, so that every mask gains a bit; then odd-weight vectors, which balance the masks.
    labels = sorted(
        vectors, key=lambda vector: (vector.bit_count() % 2 == 0, vector.bit_count())
    )
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    return [
        _to_signed_int64(
            fixed_mask
            | sum(
                ((labels[i % len(labels)] & vector).bit_count() % 2) << bit
                for i, bit in enumerate(free_bits)
            )
        )
        for vector in vectors
    ]


def find_spanning_edges(
    fingerprints_df: DataFrame, radius: int, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return edges ``(a, b)`` over distinct fingerprints, with the same components as all pairs within ``radius``."""
    # A bucket above this size has more than ``radius`` free bits, so splitting it always narrows it.
    max_bucket = max(max_bucket, 1 << radius)
    entries_df = _explode_to_buckets(
        fingerprints_df, lit(build_covering_masks(radius)).cast("array<long>")
    )
    unskewed_dfs = []
    while (
        skewed := Staged(
            _find_skewed_buckets(entries_df, max_bucket), masks=collect_set("mask")
        )
    ).rows:
        skewed_keys_df = (
            broadcast(skewed.frame)
            if skewed.rows <= _MAX_BROADCAST_BUCKETS
            else skewed.frame
        )
        unskewed_dfs.append(entries_df.join(skewed_keys_df, _BUCKET_KEYS, "left_anti"))
        skewed_entries_df = materialize(
            entries_df.join(skewed_keys_df, _BUCKET_KEYS, "left_semi")
        )
        # The mask count is bounded by the radius and recursion depth (limited by the 64 bits), not by data size.
        rows = [
            {"mask": mask, "narrower": build_covering_masks(radius, mask)}
            for mask in skewed.totals["masks"]
        ]
        child_masks_df = create_report_df(
            fingerprints_df.sparkSession, rows, "mask long, narrower array<long>"
        )
        entries_df = _explode_to_buckets(
            skewed_entries_df.join(broadcast(child_masks_df), "mask"), col("narrower")
        )

    bucket_cols = [col("fingerprint").bitwiseAND(col("mask")), col("mask")]
    partitioned_df = (
        union_by_name([*unskewed_dfs, entries_df])
        .select("fingerprint", "mask")
        .repartition(*bucket_cols)
        .sortWithinPartitions(*bucket_cols)
    )
    return map_partitions(
        partitioned_df, partial(_generate_bucket_edges, radius), "a long, b long"
    ).distinct()


def _explode_to_buckets(fingerprints_df: DataFrame, masks: Column) -> DataFrame:
    entries_df = fingerprints_df.select("fingerprint", explode(masks).alias("mask"))
    return entries_df.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _find_skewed_buckets(entries_df: DataFrame, max_bucket: int) -> DataFrame:
    """Detect oversized buckets from a sample. Misclassifying a bucket affects only runtime, not correctness."""
    sample_modulus = max(1, max_bucket // _BUCKET_SAMPLE_SIZE)
    can_exceed_limit = F.pow(2, 64 - bit_count("mask")) > max_bucket
    sample_df = entries_df.filter(
        can_exceed_limit & (pmod(xxhash64("fingerprint"), lit(sample_modulus)) == 0)
    )
    return (
        sample_df.groupBy(*_BUCKET_KEYS)
        .count()
        .filter(col("count") * sample_modulus > max_bucket)
        .select(*_BUCKET_KEYS)
    )


def _generate_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield edges from rows sorted by bucket. Each batch's last bucket is buffered, as it may span batches."""
    fingerprints = masks = np.zeros(0, np.int64)
    for batch in batches:
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        masks = np.append(masks, batch["mask"])
        complete_bounds = run_bounds(masks, fingerprints & masks)[:-1]
        yield _build_spanning_forest(
            fingerprints[: complete_bounds[-1]], complete_bounds, radius
        )
        fingerprints = fingerprints[complete_bounds[-1] :]
        masks = masks[complete_bounds[-1] :]
    yield _build_spanning_forest(fingerprints, np.array([0, len(fingerprints)]), radius)


def _build_spanning_forest(
    fingerprints: np.ndarray, bucket_bounds: np.ndarray, radius: int
) -> Columns:
    """Connect pairs within ``radius`` by union-find, comparing at offsets 1, 2, ... vectorized across buckets."""
    unsigned = fingerprints.view(np.uint64)
    bucket_ends = np.repeat(bucket_bounds[1:], np.diff(bucket_bounds))
    parents = np.arange(len(fingerprints))
    left = np.arange(len(fingerprints))
    offset = 1
    while len(left := left[left + offset < bucket_ends[left]]):
        matches = left[
            np.bitwise_count(unsigned[left] ^ unsigned[left + offset]) <= radius
        ]
        _union_sets(parents, matches, matches + offset)
        offset += 1
    non_roots = np.flatnonzero(parents != np.arange(len(fingerprints)))
    return {
        "a": fingerprints[non_roots],
        "b": fingerprints[_find_roots(parents, non_roots)],
    }


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots


def _to_signed_int64(bits: int) -> int:
    return (bits + (1 << 63)) % (1 << 64) - (1 << 63)
