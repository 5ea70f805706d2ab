"""Read and write token ids as compressed binary shards, sorted by ``doc_id``.

Ids are replaced by their corpus-wide frequency rank, so that the 256 most frequent take one byte, and
the ranks are encoded with ``stream_vbyte``. An output folder contains:

* ``ranks.u32``: the id of each rank, as little-endian unsigned 32-bit integers.
* ``shards/*.svb``: a ``HEADER``, an ``INDEX_ENTRY`` per document, all control bytes, then all data bytes.
* ``manifest``: a Parquet table of the shards and their global token offsets. It is written last.

Every task attempt writes to unique file names, and only attempts that Spark accepts are added to the manifest.
Readers use the manifest, so a lost executor can leave an orphaned file but cannot corrupt the result.
"""

import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from riskframe.errors import DataError
from riskframe.llm import stream_vbyte
from riskframe.llm.groups import with_row_key
from riskframe.llm.ragged import Ragged, lengths_to_bounds, run_bounds
from riskframe.llm.tasks import (
    Columns,
    select_document_texts,
    map_batches,
    map_partitions,
)
from riskframe.llm.tokenizer_files import Encoder
from riskframe.sources.paths import exists, hadoop_path, write_bytes
from riskframe.sources.scratch import Staged, materialize

SHARD_BYTES = 32 << 20

MAGIC = b"RFTOKEN1"
# The checksum is the CRC-32 of everything after the header.
HEADER = np.dtype([("magic", "S8"), ("n_docs", "<u4"), ("checksum", "<u4")])
INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("id_is_null", "?"),
        ("n_tokens", "<u4"),
        ("n_data_bytes", "<u4"),
    ]
)

_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, write the ids to a new folder and return the manifest.

    Executors write through Arrow, so the folder must be a shared mount or on HDFS, S3, GCS or Azure. Null
    or empty text produces only the end id. Duplicate rows are written consecutively, and null document ids
    sort first. Frequency ties are broken by token id. Other columns are ignored, and empty input writes no shards.
    """
    spark = docs.sparkSession
    folder = _to_qualified_uri(spark, folder)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer_path, end_id))
    id_type = encoder.value.id_type

    encoded_df = map_batches(
        select_document_texts(docs),
        partial(_encode_batch, encoder),
        "doc_id long, ids binary",
    )
    with Staged(with_row_key(encoded_df), compression="zstd") as tokens:
        ranked_ids = _rank_ids_by_frequency(tokens.frame, id_type)
        write_bytes(spark, f"{folder}/ranks.u32", ranked_ids.tobytes())
        # Sorting by row key as well lets range partitioning split a heavily skewed doc_id.
        sorted_df = tokens.frame.orderBy("doc_id", "row_key")
        write_partition = partial(
            _write_shards, folder, ranked_ids, id_type, shard_bytes
        )
        shards = materialize(
            map_partitions(
                sorted_df,
                write_partition,
                "file string, n_docs long, n_tokens long, n_bytes long",
            )
        )

    # File names sort in document order. The unpartitioned window only holds one small row per shard.
    preceding_shards = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    shards.withColumn(
        "start", zeroifnull(F.sum("n_tokens").over(preceding_shards))
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for each document, using one task per shard.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit
    integers. A checksum mismatch in any shard fails the job.
    """
    folder = _to_qualified_uri(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    shards = manifest.repartition(max(1, manifest.count()))
    return map_partitions(
        shards,
        partial(_read_shards, folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _encode_batch(encoder: Broadcast, batch: pa.RecordBatch) -> Columns:
    return {"doc_id": batch["doc_id"], "ids": encoder.value(batch["text"]).to_binary()}


def _rank_ids_by_frequency(tokens: DataFrame, id_type: np.dtype) -> np.ndarray:
    """Return the distinct token ids by descending frequency. The collect is bounded by the vocabulary size."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        counts = np.bincount(Ragged.from_binary(batch["ids"], id_type).values)
        return {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(
        tokens.select("ids"), count_batch, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return (
        totals.sort_by([("count", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype("<u4")
    )


def _write_shards(
    folder: str,
    ranked_ids: np.ndarray,
    id_type: np.dtype,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    rank_by_id = np.zeros(ranked_ids.max(initial=0) + 1, np.uint32)
    rank_by_id[ranked_ids] = np.arange(len(ranked_ids))
    compressed = (
        _compress_documents(
            batch["doc_id"],
            Ragged.from_binary(batch["ids"], id_type).lookup(rank_by_id),
        )
        for batch in batches
    )
    file_system, path = _resolve_file_system(f"{folder}/shards")
    file_system.create_dir(path)
    for shard_number, parts in enumerate(_group_into_shards(compressed, shard_bytes)):
        indexes, controls, data = zip(*parts, strict=True)
        index, checksum = np.concatenate(indexes), 0
        sections = [index.tobytes(), *controls, *data]
        for section in sections:
            checksum = zlib.crc32(section, checksum)
        file_name = f"{TaskContext.get().partitionId():08d}-{shard_number:06d}-{uuid.uuid4().hex}.svb"
        with file_system.open_output_stream(f"{path}/{file_name}") as shard:
            shard.writelines(
                [np.array((MAGIC, len(index), checksum), HEADER).tobytes(), *sections]
            )
            n_bytes = shard.tell()
        yield {
            "file": [file_name],
            "n_docs": [len(index)],
            "n_tokens": [int(index["n_tokens"].sum())],
            "n_bytes": [n_bytes],
        }


def _compress_documents(doc_ids: pa.Array, ranks: Ragged) -> tuple[np.ndarray, ...]:
    """Compress a batch of documents into index entries, control bytes and data bytes."""
    control, data = stream_vbyte.encode(ranks)
    fields = [
        np.asarray(doc_ids.fill_null(0)),
        np.asarray(doc_ids.is_null()),
        ranks.lengths,
        data.lengths,
    ]
    return np.rec.fromarrays(fields, INDEX_ENTRY), control.values, data.values


def _group_into_shards(
    compressed: Iterator[tuple[np.ndarray, ...]], shard_bytes: int
) -> Iterator[list[tuple[np.ndarray, ...]]]:
    """Group compressed batches into shards, flushing each shard once it reaches ``shard_bytes``."""
    parts = []
    for part in compressed:
        parts.append(part)
        if (
            sum(section.nbytes for sections in parts for section in sections)
            >= shard_bytes
        ):
            yield parts
            parts = []
    if parts:
        yield parts


def _read_shards(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    ranked_ids = np.frombuffer(_read_file(f"{folder}/ranks.u32"), "<u4")
    for shard in (row for batch in batches for row in batch.to_pylist()):
        index, control, data = _open_shard(f"{folder}/shards/{shard['file']}")
        n_tokens = index["n_tokens"].astype(np.int64)
        token_offsets = lengths_to_bounds(n_tokens)[:-1]
        for start, end in pairwise(run_bounds(token_offsets // _TOKENS_PER_BATCH)):
            compressed = (
                stream.values[stream.bounds[start] : stream.bounds[end]]
                for stream in (control, data)
            )
            yield {
                "doc_id": pa.array(
                    index["doc_id"][start:end].copy(),
                    mask=index["id_is_null"][start:end],
                ),
                "start": shard["start"] + token_offsets[start:end],
                "n_tokens": n_tokens[start:end],
                "ids": stream_vbyte.decode(*compressed, n_tokens[start:end])
                .lookup(ranked_ids)
                .to_binary(),
            }


def _open_shard(uri: str) -> tuple[np.ndarray, Ragged, Ragged]:
    """Read and validate a shard, returning its index and per-document control and data bytes."""
    content = np.frombuffer(_read_file(uri), np.uint8)
    header = content[: HEADER.itemsize]
    body = content[HEADER.itemsize :]
    magic, n_docs, checksum = header.view(HEADER).item() if len(body) else (b"", 0, 0)
    if magic != MAGIC or zlib.crc32(body) != checksum:
        raise DataError(f"{uri} is damaged or no token shard")
    index = np.frombuffer(body, INDEX_ENTRY, n_docs)
    control_bounds = lengths_to_bounds(stream_vbyte.control_lengths(index["n_tokens"]))
    control, data = np.split(body[index.nbytes :], [control_bounds[-1]])
    return (
        index,
        Ragged(control, control_bounds),
        Ragged(data, lengths_to_bounds(index["n_data_bytes"])),
    )


def _read_file(uri: str) -> bytes:
    file_system, path = _resolve_file_system(uri)
    with file_system.open_input_file(path) as stream:
        return stream.read()


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path. Local paths bypass Arrow's URI parser because Hadoop leaves them unescaped."""
    return (
        (LocalFileSystem(), uri.removeprefix("file:"))
        if uri.startswith("file:")
        else FileSystem.from_uri(uri)
    )


def _to_qualified_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so that it resolves identically on every executor."""
    file_system, path = hadoop_path(spark, folder)
    return file_system.makeQualified(path).toString()
