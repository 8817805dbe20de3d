"""Vectors as exact integers: conversion, batches as matrices, and sums per group."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 2**26


def integer_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, computed in double precision.

    Null for a vector that is null or has a null, NaN or infinite component. A component that
    comes to 2^26 or more ends the job with an error: its squared distances need not fit a long.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    too_large = F.exists(vector, lambda x: F.abs(x.cast("double") * scale) >= LARGEST)
    return F.when(usable & too_large, F.raise_error(F.lit(f"a vector component times {scale} reaches {LARGEST}"))).when(
        usable, scaled.cast("array<int>"))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column, all of one length, as rows of 64-bit integers."""
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


class GroupSums:
    """Component sums and sizes of a fixed number of groups, gathered batch by batch in one task."""

    COLUMNS = "group int, component int, total long"

    def __init__(self, groups: int) -> None:
        self.groups, self.totals = groups, None

    def add(self, x: np.ndarray, group: np.ndarray) -> None:
        if self.totals is None:
            self.totals = np.zeros((self.groups, x.shape[1] + 1), np.int64)
        order = group.argsort(kind="stable")
        present, first = np.unique(group[order], return_index=True)
        counted = np.column_stack([x, np.ones(len(x), np.int64)])
        self.totals[present] += np.add.reduceat(counted[order], first)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """One row per component of each group with members; the last component is the size."""
        if self.totals is not None:
            group = self.totals[:, -1].nonzero()[0]
            width = self.totals.shape[1]
            yield pa.record_batch({
                "group": pa.array(group.repeat(width), pa.int32()),
                "component": pa.array(np.tile(np.arange(width), len(group)), pa.int32()),
                "total": pa.array(self.totals[group].ravel(), pa.int64()),
            })


def floored_means(partial: DataFrame, before: np.ndarray) -> np.ndarray:
    """``before`` with the row of every group that has members replaced by their floored mean.

    ``partial`` holds the ``GroupSums`` rows of all tasks. The driver gets one number per group
    and component, however many vectors there are.
    """
    totals: dict[int, dict[int, int]] = {}
    for r in partial.groupBy("group", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals.setdefault(r.group, {})[r.component] = int(r.total)
    after = before.copy()
    for group, total in totals.items():
        after[group] = [total[i] // total[before.shape[1]] for i in range(before.shape[1])]
    return after


def decimal_list(numbers: Iterable[int]) -> bytes:
    """The numbers in decimal, joined by commas."""
    return ",".join(map(str, numbers)).encode()
