"""Exact deduplication by progressive refinement, using only built-in DataFrame functions.

Two texts are duplicates if they are identical after removing ASCII whitespace. Documents are grouped by
normalized length, then also by prefix hash. Singleton groups contain no duplicates, so only the remaining
candidates are hashed in full, in a second scan. Shuffles carry ids and hashes, never text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    length,
    lit,
    pmod,
    replace,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    xxhash64,
)

from riskframe.llm.groups import filter_kept_documents, with_row_key, with_group_totals
from riskframe.llm.tasks import text_or_empty
from riskframe.operators.relational import alias_columns
from riskframe.sources.scratch import materialize

PREFIX_BYTES = 128

_WHITE_SPACE = " \n\t\r\v\f"
# Maximum number of 64-bit words in the candidate bitmap, which bounds its broadcast size.
_BITMAP_WORDS = 1 << 21


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace to normalize the text for comparison."""
    for character in _WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def find_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES, **extra_cols: Column
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` for every row, plus any ``extra_cols``.

    ``extra_cols`` are computed in the first scan, from ``doc_id``, ``text`` and the normalized text ``content``.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id (nulls last).
    Null, empty and blank texts are all treated as equal. Duplicate rows each count towards ``group_size``,
    and exactly one row per group is ``kept``. Other columns are ignored, and empty input gives empty output.
    """
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    texts_df = texts_df.withColumn(
        "content", remove_whitespace(col("text")).cast("binary")
    )
    payload = struct("doc_id", *alias_columns(extra_cols)).alias("carried")
    prefix_hash = xxhash64(substring("content", 1, prefix_bytes))
    signatures_df = materialize(
        texts_df.select(
            "doc_id",
            length("content").alias("length"),
            prefix_hash.alias("prefix"),
            payload,
        )
    )

    candidates_df = _filter_duplicate_candidates(
        _filter_duplicate_candidates(signatures_df, "length"), "length", "prefix"
    )
    bitmap_df = materialize(
        candidates_df.groupBy(_bitmap_word_index().alias("word")).agg(
            bit_or(_bitmap_bit_mask()).alias("bits")
        )
    )

    unique_df = _filter_by_bitmap(signatures_df, bitmap_df, "left_anti").select(
        "carried",
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
    )
    hashed = _filter_by_bitmap(texts_df, bitmap_df, "left_semi").select(
        "doc_id",
        length("text").alias("n_chars"),
        unhex(sha2("content", 256)).alias("digest"),
        payload,
    )
    result_df = unique_df.unionByName(
        _choose_keepers(materialize(with_row_key(hashed)))
    )
    return result_df.select(
        "carried.doc_id",
        "keep_id",
        "group_size",
        "kept",
        *[f"carried.{name}" for name in extra_cols],
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def _filter_duplicate_candidates(rows: DataFrame, *keys: str) -> DataFrame:
    """Drop rows whose keys are unique. Including the id in the join key avoids skew from large groups."""
    groups_df = rows.groupBy(*keys).agg(
        count("*").alias("size"), F.min("doc_id").alias("doc_id")
    )
    return rows.join(groups_df.filter(col("size") == 1), [*keys, "doc_id"], "left_anti")


def _bitmap_word_index() -> Column:
    return pmod(xxhash64(shiftright("doc_id", 6)), lit(_BITMAP_WORDS))


def _bitmap_bit_mask() -> Column:
    return expr("shiftleft(1L, cast(coalesce(doc_id, 0) & 63 AS int))")


def _filter_by_bitmap(
    rows: DataFrame, bitmap_df: DataFrame, join_type: str
) -> DataFrame:
    """Semi- or anti-join rows against the candidate bitmap. False positives only cost an extra full hash."""
    is_set = (_bitmap_word_index() == col("word")) & (
        col("bits").bitwiseAND(_bitmap_bit_mask()) != 0
    )
    return rows.join(broadcast(bitmap_df), is_set, join_type)


def _choose_keepers(hashed: DataFrame) -> DataFrame:
    sort_key = struct(-col("n_chars"), col("doc_id").isNull(), "doc_id", "row_key")
    grouped_df = with_group_totals(
        hashed, "digest", group_size=(F.sum, lit(1)), keeper=(F.min, sort_key)
    )
    is_kept = col("row_key") == col("keeper.row_key")
    return grouped_df.select(
        "carried",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
    )
