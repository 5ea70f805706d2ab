"""Tests for SimHash clustering, validated against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from riskframe.llm import queries, simhash
from riskframe.llm.covering import build_covering_masks, find_spanning_edges
from tests.llm.corpora import documents, split_lowercase_words, make_edge_case_rows
from tests.support import (
    assert_same_rows,
    frame,
    read_rows,
    get_sample_data_path,
    settings,
)

UINT64_MASK = 2**64 - 1


def fingerprint(text, width=4):
    words = split_lowercase_words(text)
    shingle_starts = range(max(1, len(words) - width + 1)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + width]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_near_duplicate_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    ]


def compute_expected_clusters(rows, width=4, radius=4):
    doc_fingerprints = [(doc_id, fingerprint(text, width)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, radius)
    )
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def generate_near_duplicate_chain(n):
    """Generate n documents that each differ from the previous one by one word, so the first and last are dissimilar."""
    rng = Random(4)
    words = [f"w{n}" for n in range(400)]
    rows = []
    for doc_id in rng.sample(range(2000, 3000), n):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    masks = build_covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert min((mask & UINT64_MASK).bit_count() for mask in masks) >= 32
    exclusion_bitsets = [
        sum(1 << n for n, mask in enumerate(masks) if not mask >> bit & 1)
        for bit in range(64)
    ]
    for bitsets in combinations(set(exclusion_bitsets), radius):
        intersection = -1
        for masks_without_bit in bitsets:
            intersection &= masks_without_bit
        assert intersection


@pytest.mark.parametrize("max_bucket", [2048, 40])
def test_spanning_edges_preserve_components_even_with_oversized_buckets(
    spark, max_bucket
):
    rng, fingerprints = Random(2), set()
    for centre in (0, -1, rng.getrandbits(63)):
        for n_flips in rng.choices(range(1, 7), k=250):
            fp = centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
            fingerprints.add((fp + 2**63) % 2**64 - 2**63)
    fingerprints_df = frame(spark, "fingerprint long", [(fp,) for fp in fingerprints])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        edges = find_spanning_edges(fingerprints_df, 4, max_bucket).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )


@pytest.mark.parametrize(("width", "radius"), [(4, 4), (2, 1)])
def test_clusters_match_brute_force_on_edge_cases_and_edit_chains(spark, width, radius):
    rows = make_edge_case_rows() + generate_near_duplicate_chain(60)
    actual = simhash.find_near_duplicates(
        documents(spark, rows), width, radius
    ).collect()
    assert_same_rows(
        [(doc_id, fp & UINT64_MASK, cluster_id) for doc_id, fp, cluster_id in actual],
        compute_expected_clusters(rows, width, radius),
    )


def test_clusters_match_brute_force_on_sample_data(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(get_sample_data_path("sf0.001"), "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", cluster_id)
        for doc_id, fp, cluster_id in compute_expected_clusters(rows)
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, get_sample_data_path("sf0.001")).collect(),
        expected,
    )


def test_deduplication_keeps_one_document_per_cluster(spark):
    docs_df = documents(
        spark,
        [
            (3, "A b c d"),
            (2, "a  b c D"),
            (2, "a  b c D"),
            (4, "other"),
            (6, None),
            (5, " "),
        ],
    )
    expected_df = docs_df.filter(col("doc_id").isin(2, 4, 5)).distinct()
    assert_same_rows(
        simhash.drop_near_duplicates(docs_df).collect(), expected_df.collect()
    )


def test_empty_input(spark):
    assert not simhash.find_near_duplicates(documents(spark, [])).collect()
