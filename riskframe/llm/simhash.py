"""Near-duplicate detection using 64-bit SimHash fingerprints and a Hamming distance threshold.

Fingerprints are deduplicated before comparison, ``covering`` finds the edges between distinct fingerprints
with no false negatives, and the connected components form the duplicate groups.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from riskframe.llm.covering import MAX_BUCKET, find_spanning_edges
from riskframe.llm.groups import filter_kept_documents, with_row_key, salted_left_join
from riskframe.llm.ragged import Ragged, lengths_to_bounds, list_bounds
from riskframe.llm.tasks import Columns, select_document_texts, map_batches
from riskframe.llm.words import lowercase_words
from riskframe.operators.graph import connected_components
from riskframe.operators.relational import join_aggregate
from riskframe.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_HASH_BATCH_SIZE = 1 << 16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, with the 64-bit SimHash stored as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, counting duplicates.
    Text shorter than ``shingle_words`` words is treated as one shingle. Text with no words has fingerprint zero.
    """
    batch_func = partial(_fingerprint_batch, shingle_words)
    return map_batches(
        select_document_texts(docs), batch_func, "doc_id long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Group near-duplicate documents, returning ``(doc_id, fingerprint, component_id)`` for each input row.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Null, empty and blank texts have fingerprint zero and are matched
    normally. Duplicate rows are preserved. Rows with a null id are also matched, and ``component_id`` is null only
    if every id in the component is null. Other columns are ignored, and empty input returns an empty DataFrame.
    ``max_bucket`` does not affect the result.
    """
    fingerprints = materialize(with_row_key(compute_fingerprints(docs, shingle_words)))
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id")
    )
    edges = materialize(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance, max_bucket)
    )

    # Nodes sort by their minimum doc_id, nulls last, so each component's root node carries the component id.
    node = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "fingerprint")
    for endpoint in ("a", "b"):
        nodes = distinct_df.select(
            col("fingerprint").alias(endpoint), node.alias("node")
        )
        edges = (
            join_aggregate(edges, nodes, endpoint)
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )
    non_root_nodes = connected_components(edges).filter(col("node") != col("component"))
    root_ids = non_root_nodes.select(
        "node.fingerprint", col("component.doc_id").alias("smallest")
    )

    labels = distinct_df.join(root_ids, "fingerprint", "left").select(
        "fingerprint", coalesce("smallest", "doc_id").alias("component_id")
    )
    return salted_left_join(fingerprints, labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_kept_documents(
        docs, groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    hashes = _hash_shingles(batch["text"], shingle_words)
    # A per-document histogram of each byte position gives the counts for all eight of its bits at once.
    bin_offsets = 256 * hashes.owners()
    bit_counts = np.hstack(
        [
            np.bincount(bin_offsets + byte, minlength=256 * hashes.rows).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
            for byte in hashes.values.view(np.uint8).reshape(-1, 8).T
        ]
    )
    majority_bits = np.packbits(
        2 * bit_counts > hashes.lengths[:, None], axis=1, bitorder="little"
    )
    return {"doc_id": batch["doc_id"], "fingerprint": majority_bits.view("<i8").ravel()}


def _hash_shingles(texts: pa.Array, shingle_words: int) -> Ragged:
    """Hash each text's word shingles. Appending a space to each word makes every shingle a slice of one buffer."""
    words = lowercase_words(texts)
    delimited = Ragged.from_binary(
        pc.binary_join_element_wise(words.flatten().cast(pa.string()), "", " ")
    )
    doc_bounds = list_bounds(words)
    n_words = np.diff(doc_bounds)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    hashes = Ragged(np.empty(n_shingles.sum(), "<u8"), lengths_to_bounds(n_shingles))
    word_offsets = hashes.places() + np.repeat(doc_bounds[:-1], n_shingles)
    starts = delimited.bounds[word_offsets]
    ends = delimited.bounds[word_offsets + np.repeat(width, n_shingles)] - 1
    buffer = delimited.values.tobytes()
    for batch_start in range(0, len(word_offsets), _HASH_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
        spans = zip(
            starts[batch_slice].tolist(), ends[batch_slice].tolist(), strict=True
        )
        hashes.values[batch_slice] = [
            xxh64_intdigest(buffer[start:end], _SEED) for start, end in spans
        ]
    return hashes
