"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
)

from riskframe.llm import (
    bpe,
    exact_dedup,
    extraction,
    language,
    lm_scoring,
    neighbours,
    packing,
    simhash,
    token_counts,
    token_files,
)
from riskframe.llm.tokenizer_files import resolve_tokenizer_path
from riskframe.sources.scratch import resolve_output_dir
from riskframe.sources.tables import table_path

__all__ = [
    "byte_pair_round_trip",
    "document_token_counts",
    "exact_duplicate_groups",
    "language_id",
    "language_model_scores",
    "near_duplicate_groups",
    "nearest_embeddings",
    "packed_pieces",
    "page_texts",
    "token_file_round_trip",
]

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a fold membership predicate based on the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_id(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, excluding the third flagged ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = language.fit_language_model(
        docs.filter(~held_out), resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    )
    return language.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a language model trained without the seventh flagged ``held_out``."""
    held_out = in_fold(2, 7)
    scores = lm_scoring.score_documents(
        read_documents(spark, data_dir), train_on=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document piece after packing into 2,048-token sequences."""
    return build_packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents using end-of-document id 0, replacing each piece's token ids with their CRC-32."""
    pieces = packing.split_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=0
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files using end-of-document id 1 and read them back, replacing token ids with their CRC-32."""
    tokens_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    docs = read_documents(spark, data_dir)
    token_files.write_token_files(
        docs,
        tokens_dir,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=1,
    )
    return (
        token_files.read_token_files(spark, tokens_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = packing.SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, flagging those with more than ``limit`` tokens."""
    counts = token_counts.count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extraction.extract_main_text(
        spark.read.parquet(table_path(data_dir, "pages"))
    )
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with BPE, returning the SHA-256 of the token ids and of the decoded bytes."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    return bpe.encode_documents(
        read_documents(spark, data_dir), ranks_path, decode_again=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical id after exact deduplication and the SHA-256 of its whitespace-free text."""
    return exact_dedup.find_exact_duplicates(
        read_documents(spark, data_dir), text_sha256=sha2("content", 256)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each row whose id is divisible by 100."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return neighbours.find_nearest_neighbours(
        embeddings, is_query=col("vec_id") % 100 == 0
    )
