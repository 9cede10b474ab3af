"""End-to-end tests for the corpus pipeline. The insults and the password are synthetic test data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hitmill.llm.tables import SCHEMAS
from hitmill.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_sentences,
    with_conflicting_columns,
)

CLEAN_DOCS = [(100 + n, generate_sentences(n, 90)) for n in range(20)]
BENCHMARK_ITEM = generate_sentences(500, 27)
INJECTED_DOCS = [
    (50, f"{CLEAN_DOCS[0][1]} You stupid idiot."),
    (200, CLEAN_DOCS[0][1]),
    (201, f"{CLEAN_DOCS[1][1]} With a new end."),
    (202, f"{generate_sentences(501, 90)} {BENCHMARK_ITEM}"),
    (203, "The config says password = hunter2hunter2 today."),
]


@pytest.fixture
def corpus_dir(spark, tmp_path):
    tables = {"documents": [], "labels": [], "benchmark": [BENCHMARK_ITEM, None]}
    for name, rows in tables.items():
        make_documents(spark, rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS + CLEAN_DOCS + INJECTED_DOCS)
    ).withColumn("n_chars", F.length("text"))
    columns = docs_df.columns
    remaining_ids = {row.doc_id for row in docs_df.collect()}
    removed_ids = {}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        removed_ids[name] = remaining_ids - {row.doc_id for row in docs_df.collect()}
        remaining_ids -= removed_ids[name]
        assert docs_df.columns == columns
    assert removed_ids == {
        "toxicity": {50},
        "near_duplicates": {200, 201},
        "decontamination": {202},
        "secrets": set(),
    }
    masked_text = "The config says password = [SECRET] today."
    assert docs_df.filter("doc_id = 203").select("text", "n_chars").collect() == [
        (masked_text, len(masked_text))
    ]
    assert {
        row.doc_id
        for row in pack_stage(spark, docs_df, corpus_dir).select("doc_id").collect()
    } == remaining_ids


def test_run_packs_exactly_the_clean_documents(spark, tmp_path):
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in CLEAN_DOCS + INJECTED_DOCS
    ]
    for name, table_rows in {
        "documents": rows,
        "labels": [(50, 0, 1), (100, 1, 0)],
        "benchmark": [BENCHMARK_ITEM],
    }.items():
        make_documents(spark, table_rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    token_counts = (
        pieces_df.groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("packed"))
        .collect()
    )
    assert sorted(row.doc_id for row in token_counts) == [*range(100, 120), 203]
    assert all(row.packed == row.doc_tokens for row in token_counts)


def test_empty_corpus_returns_no_pieces(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
