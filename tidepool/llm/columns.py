"""Helpers for text columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


TEXTS_PER_BATCH = 1000


def in_small_batches(documents: DataFrame) -> DataFrame:
    """``documents``, after telling its session to hand Python a thousand rows at a time.

    Spark's default of ten thousand is meant for numbers; that many texts, and what is made
    of them, can outgrow a Python worker. The setting stays, since results are lazy.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return documents
