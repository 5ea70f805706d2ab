"""Tests for nearest neighbour search, validated against brute-force k-NN."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskframe.llm import queries
from riskframe.llm.multi_index import Codebooks
from riskframe.llm.neighbours import IndexSettings, find_nearest_neighbours
from tests.llm.corpora import documents
from tests.support import assert_same_rows, read_rows, get_sample_data_path, settings

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def is_query():
    return col("vec_id") % 100 == 0


def compute_exact_knn(vectors, k=10):
    return [
        (query_id, rank, vec_id, distance)
        for query_id in vectors
        if query_id % 100 == 0
        for rank, (distance, vec_id) in enumerate(
            sorted(
                (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
                for vec_id in vectors
                if vec_id != query_id
            )[:k],
            1,
        )
    ]


def compute_recall(neighbours, vectors):
    true_pairs = {
        (query_id, vec_id) for query_id, _, vec_id, _ in compute_exact_knn(vectors)
    }
    return sum((row.query_id, row.vec_id) in true_pairs for row in neighbours) / len(
        true_pairs
    )


def test_cells_are_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(500, 7)), 9)
    query = rng.normal(size=7)
    centroids = [
        np.concatenate([first, second])
        for first in codebooks.first
        for second in codebooks.second
    ]
    probe_order = list(codebooks.cells_by_distance(query))
    assert probe_order == sorted(
        range(81), key=lambda cell: math.dist(centroids[cell], query)
    )
    assert probe_order[0] == codebooks.cells_of(query[None])[0]


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_recall_on_sample_data(spark, sample):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(get_sample_data_path(sample), "embeddings")
    }
    neighbours = sorted(
        queries.nearest_embeddings(spark, get_sample_data_path(sample)).collect()
    )
    assert [row[:2] for row in neighbours] == [
        row[:2] for row in sorted(compute_exact_knn(vectors))
    ]
    assert neighbours == sorted(
        neighbours, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    distances = [
        math.dist(vectors[row.query_id], vectors[row.vec_id]) for row in neighbours
    ]
    assert [row.score for row in neighbours] == pytest.approx(distances, rel=1e-12)
    assert compute_recall(neighbours, vectors) >= 0.9


def test_results_are_independent_of_shard_and_block_size_with_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = 10 * rng.normal(size=(30, 8))[rng.integers(30, size=3000)] + rng.normal(
        size=(3000, 8)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = documents(spark, vectors.items(), VECTOR_SCHEMA)
    baseline_rows = find_nearest_neighbours(vectors_df, is_query()).collect()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        sharded_rows = find_nearest_neighbours(
            vectors_df,
            is_query(),
            settings=IndexSettings(shard_rows=100, block_queries=8),
        ).collect()
    assert_same_rows(sharded_rows, baseline_rows)
    assert compute_recall(baseline_rows, vectors) >= 0.9
    assert [row.vec_id for row in sorted(baseline_rows) if row.query_id == 0] == list(
        range(3, 33, 3)
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_vectors = {
        0: [1.0, 0.0, 0.0],
        100: [0.0, -1.0, 0.0],
        7: [1.0, 0.0, 0.0],
        3: [0.0, 0.0, 1.0],
        -200: [1e30, 0.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [math.nan, 1.0, 1.0],
        [1.0, -math.inf, 1.0],
        [1.0, 2.0],
    ]
    rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (7, valid_vectors[7]),
        (None, valid_vectors[3]),
    ]
    rows += [(100 * n, vector) for n, vector in enumerate(invalid_vectors, start=2)]
    assert_same_rows(
        find_nearest_neighbours(
            documents(spark, rows, VECTOR_SCHEMA), is_query()
        ).collect(),
        compute_exact_knn(valid_vectors),
    )


@pytest.mark.parametrize(
    "vectors", [{}, {0: [1.0]}, {0: [1.0], 1: [3.0]}, {1: [1.0, 2.0], 2: [2.0, 1.0]}]
)
def test_input_with_fewer_than_k_vectors(spark, vectors):
    neighbours_df = find_nearest_neighbours(
        documents(spark, vectors.items(), VECTOR_SCHEMA), is_query()
    )
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_same_rows(neighbours_df.collect(), compute_exact_knn(vectors))
