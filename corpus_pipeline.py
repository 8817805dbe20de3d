"""Preparation of a training corpus: five stages from raw documents to packed sequences.

Each stage is a function of (spark, documents, folder of tables). Its result is written as
Parquet and read again as the documents of the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import in_small_batches
from tidepool.llm.labelled import with_labels
from tidepool.llm.packing import pack_documents
from tidepool.llm.personal_data import redact_personal_data
from tidepool.llm.quality import fit_quality, quality_score, text_statistics
from tidepool.llm.repeated_lines import without_repeated_lines
from tidepool.llm.similar_documents import similar_documents
from tidepool.session import stored
from tidepool.sources.tables import read_table

LEAST_QUALITY = 0.3


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text and, where there is one, the character count that goes with it."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below 0.3."""
    statistics = text_statistics(F.col("text"))
    docs = in_small_batches(docs)
    described = docs.select("doc_id", statistics.alias("statistics"))
    model = fit_quality(stored(with_labels(described, read_table(spark, sf_dir, "labels"), "quality"), "quality-sample"))
    return docs.where(quality_score(model, statistics) >= LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that stand in an earlier place, and documents made of nothing else."""
    return _with_text(without_repeated_lines(in_small_batches(docs), keep_emptied=False), F.col("text"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by a number of their own, since ids may be missing or repeated.
    """
    rows = stored(in_small_batches(docs).select(F.struct("*").alias("source"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    classes = similar_documents(rows.select(F.col("row").alias("doc_id"), "source.text")).select(F.col("doc_id").alias("row"), "class_id")
    ids = rows.select("row", F.col("source.doc_id").isNull().alias("no_id"), "source.doc_id")
    kept = classes.join(ids, "row").groupBy("class_id").agg(F.min(F.struct("no_id", "doc_id", "row")).alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("source.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, such as ``[EMAIL]``."""
    return _with_text(docs, redact_personal_data(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences for training, one row per piece of a document."""
    return pack_documents(in_small_batches(docs), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
