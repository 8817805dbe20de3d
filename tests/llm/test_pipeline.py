"""The stages of the corpus pipeline, one after another."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import tables_dir


def test_stages_pass_documents_on(spark):
    folder = tables_dir("sf0.01")
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == before.columns
        docs = after
    assert 0 < docs.count() < before.count()


def test_run(spark):
    folder = tables_dir("sf0.001")
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 1024


def test_near_duplicates_among_missing_and_repeated_ids(spark):
    rows = [(None, "the first text of its own"), (None, "a copy that has an id elsewhere"), (3, "a copy that has an id elsewhere"),
            (4, "the same text under one id"), (4, "the same text under one id"), (4, "another text under that id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert {tuple(r) for r in kept} == {rows[0], rows[2], rows[3], rows[5]} and len(kept) == 4
