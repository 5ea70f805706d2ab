"""Approximate nearest neighbour search by Euclidean distance, using an inverted multi-index.

Each row is assigned to a cell, and cells are packed into shards of bounded size; an oversized cell spans
several shards. A query visits cells by increasing distance until they contain enough candidates, and is
routed to the shards of those cells, where the candidates are reranked by exact distance. Neither the full
table nor the query set is collected or broadcast.

The number of candidates needed (the search budget) depends on the data, so it is calibrated: a few sample
rows are searched against the whole table by brute force, and the budget is set to reach the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskframe.llm.multi_index import Codebooks
from riskframe.llm.ragged import Ragged, lengths_to_bounds, run_bounds
from riskframe.llm.tasks import Columns, map_batches, map_partitions
from riskframe.operators.ranking import top_k_per_group
from riskframe.sources.scratch import Staged
from riskframe.sources.tables import create_empty_df

_MAX_CENTROIDS = 1024
_ROWS_PER_CELL = 8
# Always scan at least this many candidates per requested neighbour, since a smaller budget saves nothing.
_MIN_CANDIDATES_PER_NEIGHBOUR = 10
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Of the ``sample_rows`` sampled rows, ``calibration_queries`` calibrate the search budget and the rest train the
    codebooks. Each task compares a shard of about ``shard_rows`` rows with up to about ``block_queries`` queries.
    """

    target_recall: float = 0.98
    sample_rows: int = 20_000
    calibration_queries: int = 100
    shard_rows: int = 4096
    block_queries: int = 50_000


class _Index(NamedTuple):
    codebooks: Codebooks
    first_rows: np.ndarray
    """Start offset of each cell when all rows are sorted by cell."""
    shard_rows: int

    def shards_of(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's first shard and the number of shards its rows are distributed across."""
        cell_sizes = self.first_rows[cells + 1] - self.first_rows[cells]
        return self.first_rows[cells] // self.shard_rows, -(
            -cell_sizes // self.shard_rows
        )


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    settings: IndexSettings | None = None,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row where ``is_query`` is true.

    The input needs ``vec_id`` and ``embedding`` columns. Returns ``(query_id, rank, vec_id, score)``, where
    ``score`` is the exact distance in double precision and ties go to the smaller id. Rows with the query's own
    id are never candidates.

    A row is dropped if its id is null, if its vector is null, all zeros or has a null or non-finite component,
    or if its dimension is not the most common one. Rows with a duplicate id count as one query and one
    neighbour, at their minimum distance. Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    spark = embeddings.sparkSession
    settings = settings or IndexSettings()
    valid = _filter_valid_embeddings(embeddings, is_query)
    modal_dim = (
        valid.groupBy(size("vector").alias("width"))
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    if modal_dim is None:
        return create_empty_df(spark, StructType.fromDDL(_RESULT_SCHEMA))
    df = valid.filter(size("vector") == modal_dim["width"])
    n_rows = modal_dim["count"]

    sample = _sample(df, n_rows, settings.sample_rows)
    # Hold out the calibration queries, since rows used to fit the centroids would underestimate the budget.
    n_holdout = min(settings.calibration_queries, len(sample) // 2)
    probes = sample[: max(n_holdout, 1)]
    training = sample[n_holdout:]
    codebooks = Codebooks.fit(
        _to_vector_matrix(training),
        min(_MAX_CENTROIDS, math.isqrt(n_rows // _ROWS_PER_CELL) + 1),
    )
    assign_fn = partial(_assign_cells, spark.sparkContext.broadcast(codebooks))
    entries = Staged(
        map_batches(df, assign_fn, f"{df.schema.toDDL()}, cell int"),
        queries=count_if("is_query"),
    )
    index = _Index(
        codebooks, _compute_cell_offsets(entries.frame, codebooks), settings.shard_rows
    )

    calibrated_budget = _calibrate_search_budget(
        entries.frame, index, probes, k, settings.target_recall
    )
    budget = max(calibrated_budget, _MIN_CANDIDATES_PER_NEIGHBOUR * k)
    n_blocks = entries.totals["queries"] // settings.block_queries + 1
    candidates = _search(
        entries.frame, spark.sparkContext.broadcast(index), budget, n_blocks, k
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_k_per_group(deduplicated, "query_id", ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame, is_query: Column) -> DataFrame:
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    df = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
        coalesce(is_query, lit(False)).alias("is_query"),
    )
    # Spark orders NaN above infinity, so the finiteness check rejects it too.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = ~exists("vector", isnull)
    return df.filter(
        col("vec_id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )


def _sample(df: DataFrame, n_rows: int, sample_size: int) -> pa.RecordBatch:
    """Collect a sample of at most ``sample_size`` rows, ordered by a hash of ``vec_id``."""
    id_hash = xxhash64("vec_id")
    sample = (
        df.filter(pmod(id_hash, lit(n_rows)) < sample_size)
        .orderBy(id_hash)
        .limit(sample_size)
        .toArrow()
    )
    # The hash sample can only be empty if nearly all rows share an id.
    return pa.concat_batches(
        (sample if len(sample) else df.limit(sample_size).toArrow()).to_batches()
    )


def _assign_cells(codebooks: Broadcast, batch: pa.RecordBatch) -> Columns:
    return {
        **{name: batch[name] for name in batch.column_names},
        "cell": codebooks.value.cells_of(_to_vector_matrix(batch)),
    }


def _compute_cell_offsets(entries: DataFrame, codebooks: Codebooks) -> np.ndarray:
    """Compute each cell's start offset. The driver collects one count per cell, so at most 2 ** 20 rows."""
    cell_counts = entries.groupBy("cell").count().toArrow()
    return lengths_to_bounds(
        np.bincount(cell_counts["cell"], cell_counts["count"], codebooks.size**2)
    )


def _calibrate_search_budget(
    entries: DataFrame, index: _Index, probes: pa.RecordBatch, k: int, recall: float
) -> int:
    """Return the number of candidates to scan per query to reach ``recall`` on the calibration queries."""
    search_fn = partial(
        _brute_force_search, probes["vec_id"].to_numpy(), _to_vector_matrix(probes), k
    )
    candidates = map_partitions(
        entries, search_fn, "probe int, vec_id long, score double, cell int"
    )
    nearest = top_k_per_group(candidates, "probe", ["score", "vec_id"], k, "rank")
    ground_truth = nearest.groupBy("probe").agg(collect_list("cell"))
    cell_sizes = np.diff(index.first_rows).tolist()
    vectors = _to_vector_matrix(probes)
    required_budgets = []
    for probe_idx, cells in ground_truth.collect():
        remaining_cells, n_candidates = set(cells), 0
        for cell in index.codebooks.cells_by_distance(vectors[probe_idx]):
            if cell in remaining_cells:
                required_budgets += [n_candidates + 1] * cells.count(cell)
                remaining_cells.remove(cell)
                if not remaining_cells:
                    break
            n_candidates += cell_sizes[cell]
    return (
        int(np.quantile(required_budgets, recall, method="higher"))
        if required_budgets
        else 0
    )


def _brute_force_search(
    ids: np.ndarray, probes: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        vec_ids, vectors = batch["vec_id"].to_numpy(), _to_vector_matrix(batch)
        nearest = [
            _find_k_nearest(vec_ids, vectors, *probe, k)
            for probe in zip(ids, probes, strict=True)
        ]
        rows, scores = map(np.concatenate, zip(*nearest, strict=True))
        probe_idx = np.repeat(
            np.arange(len(ids)), [len(neighbours) for neighbours, _ in nearest]
        )
        yield {
            "probe": probe_idx,
            "vec_id": vec_ids[rows],
            "score": scores,
            "cell": batch["cell"].take(rows),
        }


def _search(
    entries: DataFrame, index: Broadcast, budget: int, n_blocks: int, k: int
) -> DataFrame:
    """Co-partition queries with the shards they search and return the scored candidates.

    Each shard is replicated once per query block. Index entries sort before queries, so queries can be streamed.
    """
    schema = f"shard long, {entries.select('vec_id', 'vector', 'is_query').schema.toDDL()}, cells array<int>"
    id_hash = xxhash64("vec_id")
    sharded = map_batches(
        entries.withColumn("draw", id_hash),
        partial(_assign_entries_to_shards, index),
        schema,
    )
    routed = map_partitions(
        entries.filter("is_query"), partial(_route_queries, index, budget), schema
    )
    combined = sharded.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    ).unionByName(routed.withColumn("block", pmod(id_hash, lit(n_blocks))))
    sorted_shards = combined.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "is_query"
    )
    return map_partitions(sorted_shards, partial(_rerank, k), _CANDIDATE_SCHEMA)


def _assign_entries_to_shards(index: Broadcast, batch: pa.RecordBatch) -> Columns:
    cells = batch["cell"].to_numpy()
    first_shard, n_shards = index.value.shards_of(cells)
    return {
        "shard": first_shard + batch["draw"].to_numpy() % n_shards,
        "vec_id": batch["vec_id"],
        "vector": batch["vector"],
        "is_query": np.zeros(len(cells), bool),
        "cells": Ragged(cells, np.arange(len(cells) + 1)).to_lists(),
    }


def _route_queries(
    index: Broadcast, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit one row per query and target shard, listing the cells to search in that shard."""
    cell_sizes = np.diff(index.value.first_rows).tolist()
    for batch in batches:
        for row, query in enumerate(_to_vector_matrix(batch)):
            cells, n_candidates = [], 0
            for cell in filter(
                cell_sizes.__getitem__, index.value.codebooks.cells_by_distance(query)
            ):
                cells.append(cell)
                n_candidates += cell_sizes[cell]
                if n_candidates >= budget:
                    break
            first_shard, n_shards = index.value.shards_of(np.array(cells))
            shard_ids = _expand_ranges(first_shard, n_shards)
            order = np.argsort(shard_ids.values, kind="stable")
            shard_cells = Ragged(
                np.repeat(cells, n_shards).astype(np.int32)[order],
                run_bounds(shard_ids.values[order]),
            )
            replicated = batch.take(np.full(shard_cells.rows, row))
            query_columns = {
                name: replicated[name] for name in ("vec_id", "vector", "is_query")
            }
            yield {
                "shard": np.unique(shard_ids.values),
                **query_columns,
                "cells": shard_cells.to_lists(),
            }


def _rerank(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    current_key, entry_batches = None, []
    for batch in batches:
        keys = [np.asarray(batch[name]) for name in ("shard", "block", "is_query")]
        for start, end in pairwise(run_bounds(*keys)):
            *group_key, is_query = (key[start] for key in keys)
            if group_key != current_key:
                current_key, entry_batches = group_key, []
            if not is_query:
                entry_batches.append(batch[start:end])
            elif entry_batches:
                yield _rerank_shard(
                    pa.concat_batches(entry_batches), batch[start:end], k
                )


def _rerank_shard(entries: pa.RecordBatch, queries: pa.RecordBatch, k: int) -> Columns:
    entries = entries.take(np.argsort(entries["cells"].flatten().to_numpy()))
    cells = entries["cells"].flatten().to_numpy()
    vec_ids = entries["vec_id"].to_numpy()
    vectors = _to_vector_matrix(entries)
    results = []
    for query_id, query, query_cells in zip(
        queries["vec_id"].to_numpy(),
        _to_vector_matrix(queries),
        queries["cells"],
        strict=True,
    ):
        starts, ends = (
            np.searchsorted(cells, query_cells.values, side)
            for side in ("left", "right")
        )
        rows = _expand_ranges(starts, ends - starts).values
        nearest, scores = _find_k_nearest(
            vec_ids[rows], vectors[rows], query_id, query, k
        )
        results.append(
            (np.full(len(nearest), query_id), vec_ids[rows[nearest]], scores)
        )
    return dict(
        zip(
            ("query_id", "vec_id", "score"),
            map(np.concatenate, zip(*results, strict=True)),
            strict=True,
        )
    )


def _find_k_nearest(
    ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of the ``k`` nearest distinct ids, excluding ``query_id``."""
    diffs = vectors - query
    distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
    candidates = np.flatnonzero(ids != query_id)
    kth = k
    while True:
        # Sort only the rows up to the ``kth`` distance, and widen the shortlist if duplicate ids leave fewer than k.
        threshold = (
            np.partition(distances[candidates], kth)[kth]
            if kth < len(candidates)
            else np.inf
        )
        shortlist = candidates[distances[candidates] <= threshold]
        shortlist = shortlist[np.lexsort((ids[shortlist], distances[shortlist]))]
        rows = shortlist[np.sort(np.unique(ids[shortlist], return_index=True)[1])[:k]]
        if len(rows) == k or len(shortlist) == len(candidates):
            return rows, distances[rows]
        kth = 2 * len(shortlist)


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    repeated = Ragged(np.repeat(starts, lengths), lengths_to_bounds(lengths))
    return Ragged(repeated.values + repeated.places(), repeated.bounds)


def _to_vector_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["vector"].flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
    )
