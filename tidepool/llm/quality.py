"""A document quality classifier over text statistics.

Random Fourier features approximate a Gaussian kernel over a dozen statistics of each
text. Every partition sums its share of the normal equations of a ridge regression on
them, and an isotonic curve turns the regression's output into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.labelled import isotonic

SYMBOLS = list(b"#*$%&|<>")


def _statistics(text: str | None) -> list[float]:
    text = text or ""
    words = text.split()
    n = max(len(words), 1)
    codes = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(len(text), 1)
    letters = max(codes[65:91].sum() + codes[97:123].sum(), 1)
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        math.log1p(len(words)),
        min(len(text) / n, 40.0),
        len(set(words)) / n ** 0.8,
        sum(map(eq, words, islice(words, 1, None))) / n,
        min(codes[SYMBOLS].sum() / n, 3.0),
        codes[65:91].sum() / letters,
        min(codes[33] / n, 2.0),
        min(codes[46] / n, 2.0),
        min(codes[44] / n, 2.0),
        codes[48:58].sum() / size,
        codes[128:].sum() / size,
        math.log1p(n / max(len(lines), 1)),
        1 - len(set(lines)) / max(len(lines), 1),
    ]


def text_statistics(text: Column) -> Column:
    """Length, repetition, symbol, case and line statistics of whole texts (null: empty)."""
    return F.pandas_udf(lambda s: s.map(_statistics), "array<double>")(text)


@dataclass
class QualityModel:
    """Everything that scoring needs: a few hundred kilobytes at most."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    boundaries: np.ndarray
    probabilities: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.frequencies + self.phases) * math.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw(self, statistics: pd.Series) -> np.ndarray:
        if not len(statistics):
            return np.zeros(0)
        return self.features(np.array(statistics.tolist())) @ self.weights


def _summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum ``part(statistics, label)`` over all batches; one array leaves each partition."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += part(np.array(batch["statistics"].tolist()), batch["label"].to_numpy())
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = rows.select("statistics", "label").coalesce(8).mapInPandas(sums, "total binary").collect()
    return sum((np.frombuffer(p.total).reshape(shape) for p in parts), np.zeros(shape))


def fit_quality(rows: DataFrame, n_features: int = 384, width: float = 3.0, ridge: float = 1e-3) -> QualityModel:
    """Fit on rows of ``statistics`` and a 0/1 ``label``.

    ``width`` is the kernel's width in standard deviations and ``ridge`` the penalty per
    training row. Without rows, every score is one half.
    """
    size = len(_statistics(""))
    moments = _summed(rows, lambda x, _: np.stack([np.ones(size) * len(x), x.sum(0), (x**2).sum(0)]), (3, size))
    n = max(moments[0, 0], 1.0)
    mean = moments[1] / n
    scale = np.sqrt(np.maximum(moments[2] / n - mean**2, 1e-6))
    random = np.random.default_rng(11)
    model = QualityModel(
        mean, scale, random.normal(size=(size, n_features)) / width, random.uniform(0, 2 * math.pi, n_features),
        np.zeros(n_features + 1), np.array([0.0]), np.array([0.5]),
    )

    def normal_equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.vstack([z.T @ z, z.T @ y])

    sums = _summed(rows, normal_equations, (n_features + 2, n_features + 1))
    model.weights = np.linalg.solve(sums[:-1] + ridge * n * np.eye(n_features + 1), sums[-1])
    raw = F.pandas_udf(lambda s: pd.Series(model.raw(s)), "double")
    model.boundaries, model.probabilities = isotonic(rows.select(raw("statistics").alias("raw"), "label"))
    return model


def quality_score(model: QualityModel, statistics: Column) -> Column:
    """The probability, from 0 to 1, that a text with these statistics is good."""

    def score(s: pd.Series) -> pd.Series:
        return pd.Series(np.interp(model.raw(s), model.boundaries, model.probabilities))

    return F.pandas_udf(score, "double")(statistics)
