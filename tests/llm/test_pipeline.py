"""Tests for the corpus pipeline, using sample documents with synthetic duplicates and invalid rows injected."""

import corpus_pipeline
from tests.llm.corpora import documents, encode_with_reference_tokenizer
from tests.support import read_rows, get_sample_data_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_its_injected_rows_and_keeps_clean_rows(spark, tmp_path):
    rows_by_prefix = {
        row["text"][:300]: row
        for row in read_rows(get_sample_data_path("sf0.001"), "documents")
    }
    clean_rows = sorted(rows_by_prefix.values(), key=lambda row: -row["n_chars"])[:60:3]
    text = clean_rows[0]["text"]
    original_id = clean_rows[0]["doc_id"]
    injected_by_stage = {
        "language_id": [(1001, None), (1002, ""), (1003, "12345 !!!")],
        "exact_dedup": [
            (1004, text),
            (1005, text.replace(" ", "")),
            (original_id, text),
        ],
        "simhash_near_dedup": [
            (1006, text.encode().upper().decode()),
            (1007, f"{text} more"),
        ],
    }
    rows = [tuple(row.values()) for row in clean_rows]
    rows += [
        (*row, None, None, None)
        for stage_rows in injected_by_stage.values()
        for row in stage_rows
    ]
    docs_df = documents(spark, rows, SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    expected_ids = [row[0] for row in rows]
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs_df, str(tmp_path))
        assert filtered_df.dtypes == docs_df.dtypes
        filtered_df.write.parquet(f"{tmp_path}/{stage_name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{stage_name}")
        for doc_id, _ in injected_by_stage[stage_name]:
            expected_ids.remove(doc_id)
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(expected_ids)

    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        row["doc_id"]: len(encode_with_reference_tokenizer(row["text"])) + 1
        for row in clean_rows
    }


def test_empty_input(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
