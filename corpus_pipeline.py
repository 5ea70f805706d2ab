"""Corpus preprocessing pipeline: language filtering, exact and near deduplication, then sequence packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return the retained documents with their input schema.

The first stage drops texts that are null, empty or contain no letters. Nulls in other columns pass through.
Deduplication keeps one row per group, breaking ties by smallest id. Empty input gives empty output in every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import exact_dedup, language, queries, simhash
from riskframe.llm.tokenizer_files import resolve_tokenizer_path
from riskframe.sources.scratch import Staged


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the corpus's own labels and keep the documents it classifies confidently."""
    return language.filter_by_language(
        docs,
        language.fit_language_model(docs, resolve_tokenizer_path(queries.BYTE_RANKS)),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts by SimHash (Hamming distance at most 4) and keep the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its position in a 2,048-token sequence."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging each result as Parquet for the next."""
    docs = queries.read_documents(spark, sf_dir)
    previous = None
    for _, stage in STAGES:
        staged = Staged(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = staged.frame, staged
    return docs
