"""Bounded training samples and calibration shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 50_000


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def with_labels(documents: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Documents outside the held-out fifth joined with their 0/1 ``label``.

    At most ``rows`` labels are used, chosen by a hash of the id, so the side that is
    broadcast has a fixed bound and the texts are never shuffled. Rows without a label
    are left out.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("double").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~is_held_out(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return documents.join(F.broadcast(chosen), "doc_id")


def isotonic(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries and probabilities of an isotonic fit of ``label`` on ``raw``.

    Without any training row the curve is the constant one half.
    """
    from pyspark.ml.regression import IsotonicRegression  # large, and of no use to Python workers

    rows = scored.select(F.col("raw").cast("double"), "label")
    if rows.isEmpty():
        return np.array([0.0]), np.array([0.5])
    model = IsotonicRegression(featuresCol="raw", labelCol="label").fit(rows)
    return model.boundaries.toArray(), model.predictions.toArray()
