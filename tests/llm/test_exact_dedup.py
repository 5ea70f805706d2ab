"""Tests for exact deduplication against reference SQL and hand-computed results."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from riskframe.llm import exact_dedup, plain_sql, queries
from riskframe.llm.groups import (
    filter_kept_documents,
    salted_left_join,
    with_group_totals,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.llm.sql import assert_matches_sql
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    frame,
    get_sample_data_path,
    settings,
)

LONG_PREFIX = "shared opening " * 20
# Rows that can be distinguished by length, by prefix, or only by their full text.
DISTINCT_ROWS = [
    (1, "own length"),
    (2, "ab"),
    (3, "ba"),
    (4, LONG_PREFIX + "x"),
    (5, LONG_PREFIX + "y"),
]


def test_matches_sql_on_sample_data(spark):
    data_dir = get_sample_data_path("sf0.01")
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, data_dir),
        data_dir,
        plain_sql.EXACT_DUPLICATE_GROUPS,
    )


def test_matches_sql_on_edge_cases_without_python_udfs(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(f" {text}" for text in EDGE_CASE_TEXTS[1::2]),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.exact_duplicate_groups(spark, str(tmp_path))
    assert_matches_sql(result, str(tmp_path), plain_sql.EXACT_DUPLICATE_GROUPS)
    assert not any(
        node in get_executed_plan(result) for node in ("Python", "Arrow", "Pandas")
    )


def test_distinguishes_documents_by_length_prefix_and_full_hash(spark):
    rows = [*DISTINCT_ROWS, (7, LONG_PREFIX + " y"), (6, "\n" + LONG_PREFIX + "y")]
    expected = [(n, n, 1, True) for n in (1, 2, 3, 4)] + [
        (5, 6, 3, False),
        (6, 6, 3, True),
        (7, 6, 3, False),
    ]
    assert_same_rows(
        exact_dedup.find_exact_duplicates(documents(spark, rows)).collect(), expected
    )


def test_only_duplicate_candidates_are_fully_hashed(spark, monkeypatch):
    hashed_rows = []
    original_choose_keepers = exact_dedup._choose_keepers
    monkeypatch.setattr(
        exact_dedup,
        "_choose_keepers",
        lambda df: hashed_rows.extend(df.collect()) or original_choose_keepers(df),
    )
    exact_dedup.find_exact_duplicates(documents(spark, DISTINCT_ROWS))
    assert sorted(row.doc_id for row in hashed_rows) == [4, 5]


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (None, "a"),
            (None, "b"),
            (-5, "alone"),
            (2, None),
            (3, ""),
        ],
    )
    expected = [
        (1, 1, 3, True),
        (1, 1, 3, False),
        (None, 1, 3, False),
        (None, None, 1, True),
        (-5, -5, 1, True),
    ]
    assert_same_rows(
        exact_dedup.find_exact_duplicates(docs).collect(),
        [*expected, (2, 2, 2, True), (3, 2, 2, False)],
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs = documents(
        spark, [(1, "a b"), (1, "a b"), (2, "ab"), (None, "no id"), (3, "c")]
    )
    expected = docs.where(~col("doc_id").eqNullSafe(2)).distinct().collect()
    assert_same_rows(exact_dedup.drop_exact_duplicates(docs).collect(), expected)
    assert_same_rows(
        filter_kept_documents(
            docs, exact_dedup.find_exact_duplicates(docs), max_broadcast_ids=0
        ).collect(),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert not exact_dedup.find_exact_duplicates(documents(spark, [])).collect()
    assert not exact_dedup.drop_exact_duplicates(documents(spark, [])).collect()


def test_skewed_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "id AS row_key", "if(id % 3 = 0, 0, id) AS key"
    )
    shuffle_join_conf = {
        "spark.sql.shuffle.partitions": 48,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, shuffle_join_conf):
        totals = with_group_totals(skewed_df, "key", size=(F.sum, lit(1)))
        for joined in (
            totals,
            salted_left_join(
                skewed_df, frame(spark, "key long, size long", [(0, 20_000)]), "key"
            ),
        ):
            partition_stats = (
                joined.withColumn("task", spark_partition_id())
                .groupBy("task")
                .agg(count("*"), F.max("size"))
            )
            assert tuple(partition_stats.groupBy().max("max(size)").first()) == (
                20_000,
            )
            assert max(row[1] for row in partition_stats.collect()) < 6000
