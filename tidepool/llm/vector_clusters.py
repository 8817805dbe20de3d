"""Centroid clustering of integer vectors with tables of squared differences.

Components are small integers, so few values occur. For every component a table holds the
squared difference of each value to each centroid; a distance is then the sum of one table
entry per component, gathered for a whole batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tidepool.llm.integer_vectors import GroupSums, floored_means, integer_vector, matrix
from tidepool.session import stored


def table_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``x`` to every centroid."""
    distances = np.zeros((len(x), len(centroids)), np.int64)
    for component, centres in zip(x.T, centroids.T, strict=True):
        low, high = component.min(), component.max()
        if high - low < len(component):
            values, place = np.arange(low, high + 1), component - low
        else:  # Values far apart: the table has a row for each that occurs.
            values, place = np.unique(component, return_inverse=True)
        distances += ((values[:, None] - centres) ** 2)[place]
    return distances


def _summing(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = GroupSums(len(centroids))
        for batch in batches:
            if len(batch):
                x = matrix(batch["x"])
                gathered.add(x, table_distances(x, centroids).argmin(1))
        yield from gathered.rows()

    return sums


def _assigning(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                distances = table_distances(matrix(batch["x"]), centroids)
                yield pa.record_batch({
                    "source": batch["source"], "cluster": pa.array(distances.argmin(1), pa.int32()), "distance": pa.array(distances.min(1), pa.int64()),
                })

    return assign


def cluster_vectors(
    vectors: DataFrame, first: Column, clusters: int = 16, rounds: int = 3, scale: int = 64, length: int = 64,
) -> tuple[DataFrame, np.ndarray]:
    """Every usable vector with its cluster, and the final centroids as rows of integers.

    The table has ``source`` (a struct of all columns but ``embedding``), ``cluster`` (from 0) and
    the squared ``distance`` to its centroid. A component ``x`` counts as ``floor(scale * x)``.
    Vectors that are null, of another ``length``, or hold nulls, NaN or infinities take no part.

    Centroids start as the vectors with the smallest value of the column ``first`` (null last,
    ties by the vector itself); with fewer vectors there are fewer centroids. Each round moves
    every centroid with members to their floored mean. Ties go to the smaller cluster number.
    """
    others = [F.col(f"`{name}`") for name in vectors.columns if name != "embedding"]
    usable = vectors.where(F.size("embedding") == length).select(F.struct(*others).alias("source"), first.alias("first"), integer_vector(F.col("embedding"), scale).alias("x"))
    usable = stored(usable.where("x is not null"), "integer-vectors")
    start = usable.orderBy(F.col("first").asc_nulls_last(), "x").select("x").limit(clusters).collect()
    centroids = np.array([r.x for r in start], np.int64).reshape(-1, length)
    for _ in range(rounds if start else 0):
        centroids = floored_means(usable.select("x").mapInArrow(_summing(centroids), GroupSums.COLUMNS), centroids)
    schema = usable.select("source").schema.add("cluster", IntegerType()).add("distance", LongType())
    return usable.select("source", "x").mapInArrow(_assigning(centroids), schema), centroids
