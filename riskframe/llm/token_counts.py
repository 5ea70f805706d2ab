"""Count tokens per document without materializing token ids.

A tokenizer splits text into pre-tokens, then splits each pre-token independently into subword pieces. Pieces are
therefore counted once per distinct pre-token in the corpus, and a document's token count is the sum of frequency
times piece count over its pre-tokens.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from riskframe.llm import vocabulary
from riskframe.llm.groups import with_row_key
from riskframe.llm.piece_model import PieceModel
from riskframe.llm.tasks import (
    Columns,
    arrow_column,
    select_document_texts,
    map_batches,
)
from riskframe.llm.tokenizer_files import PreTokenizer
from riskframe.llm.words import ChunkMapper
from riskframe.sources.scratch import materialize


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    broadcast_bytes: int = vocabulary.BROADCAST_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` per row, matching the tokenizer's library with no special tokens added.

    A ``.model`` file is loaded as SentencePiece, which treats special-token strings as ordinary text. Any other
    file is loaded as ``tokenizers`` JSON, which counts each as one token. Null text has zero bytes and zero tokens.
    Duplicate rows are preserved, other columns are ignored, and empty input returns an empty DataFrame.
    ``broadcast_bytes`` limits how much of the pre-token table is broadcast and does not affect the counts.
    """
    sc = docs.sparkSession.sparkContext
    texts = select_document_texts(docs)
    tokenizer_cls = PieceModel if tokenizer_path.endswith(".model") else PreTokenizer
    tokenizer = sc.broadcast(tokenizer_cls(tokenizer_path))
    splitter = sc.broadcast(ChunkMapper(tokenizer.value.split_all))

    pre_tokens = vocabulary.count_words(
        texts, lambda batch: splitter.value.words(batch)
    )
    n_pieces = arrow_column(
        lambda words: tokenizer.value.count_pieces(words), col("word"), "int"
    )
    piece_counts = materialize(pre_tokens.withColumn("n_pieces", n_pieces))
    frequent, rare = vocabulary.split_by_frequency(piece_counts, broadcast_bytes)

    join_frequent = partial(
        _join_frequent_words,
        splitter,
        sc.broadcast(frequent.select("word", "n_pieces").toArrow()),
    )
    schema = (
        f"doc_id long, n_bytes long, in_frequent long, {vocabulary.RARE_WORDS_SCHEMA}"
    )
    df = materialize(with_row_key(map_batches(texts, join_frequent, schema)))
    joined_df = df.join(
        vocabulary.sum_rare_word_weights(df, rare, in_rare=col("n_pieces")),
        "row_key",
        "left",
    )
    return joined_df.select(
        "doc_id",
        "n_bytes",
        (col("in_frequent") + zeroifnull("in_rare")).alias("n_tokens"),
    )


def _join_frequent_words(
    splitter: Broadcast, frequent: Broadcast, batch: pa.RecordBatch
) -> Columns:
    words = splitter.value.words(batch["text"])
    word_indices = vocabulary.lookup_word_indices(words, frequent.value)
    totals, rare = vocabulary.sum_frequent_word_weights(
        words, word_indices, frequent.value["n_pieces"].to_numpy()
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": pc.binary_length(batch["text"]),
        "in_frequent": totals,
        "rare": rare,
    }
