"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are split into two halves that are quantised separately. A query visits pairs of
centroids in the order of their summed distance until it has passed enough entries, and the
entries met are ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import stored

GROUP_ENTRIES = 8192
GROUP_QUERIES = 4096


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] - 2 * x @ centroids.T + (centroids**2).sum(1)


def _k_means(x: np.ndarray, k: int, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centroids = x[random.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(x, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        counts = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(counts, sums / np.maximum(counts, 1), centroids)
    return centroids


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class MultiIndex:
    """Centroids of both halves and the share of all entries that a query should pass."""

    left: np.ndarray
    right: np.ndarray
    share: float = 1.0

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.left.shape[1]
        return _distances(x[:, :cut], self.left), _distances(x[:, cut:], self.right)

    def cells(self, x: np.ndarray) -> np.ndarray:
        left, right = self.halves(x)
        return left.argmin(1) * len(self.right) + right.argmin(1)

    def visited(self, left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Cells in the order of summed distance, until their ``counts`` reach the share."""
        a, b = left.argsort(), right.argsort()
        wanted = self.share * counts.sum()
        heap = [(left[a[0]] + right[b[0]], 0, 0)]
        found, passed = [], 0
        while heap and passed < wanted:
            _, i, j = heapq.heappop(heap)
            cell = a[i] * len(right) + b[j]
            found.append(cell)
            passed += counts[cell]
            # Each pair enters the heap once: from its left neighbour, or along the first column.
            if j + 1 < len(b):
                heapq.heappush(heap, (left[a[i]] + right[b[j + 1]], i, j + 1))
            if not j and i + 1 < len(a):
                heapq.heappush(heap, (left[a[i + 1]] + right[b[0]], i + 1, 0))
        return np.array(found)


def fit_index(sample: np.ndarray, k: int, recall: float = 0.95, neighbours: int = 5) -> MultiIndex:
    """Centroids from unit vectors, and the share of entries to pass for the wanted recall.

    The share is measured: it is the smallest that would have found ``recall`` of the true
    neighbours of up to 500 of the sampled vectors among the sample.
    """
    random = np.random.default_rng(3)
    cut = sample.shape[1] // 2
    index = MultiIndex(_k_means(sample[:, :cut], k, random), _k_means(sample[:, cut:], k, random))
    queries = random.choice(len(sample), min(500, len(sample)), replace=False)
    left, right = index.halves(sample)
    summed = left[queries][:, left.argmin(1)] + right[queries][:, right.argmin(1)]
    cosine = sample[queries] @ sample.T
    cosine[np.arange(len(queries)), queries] = -2
    true = np.argsort(-cosine, 1)[:, :neighbours]
    needed = (np.take_along_axis(summed, true, 1)[:, :, None] >= summed[:, None, :]).mean(2)
    index.share = float(np.quantile(needed, recall))
    return index


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _searcher(index: MultiIndex, keep: int):
    def search(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        columns = ["query", "entry", "score"]
        if not len(entries) or not len(queries):
            return pd.DataFrame(columns=columns)
        entries = entries.sort_values("entry", ignore_index=True)
        scores = _unit(queries["vector"]) @ _unit(entries["vector"]).T
        cells = entries["cell"].to_numpy() % len(index.right)
        seen = np.zeros((len(queries), len(index.right)), bool)
        for row, places in enumerate(queries["places"]):
            seen[row, places] = True
        scores[~seen[:, cells]] = -np.inf
        best = np.argsort(-scores, 1, kind="stable")[:, :keep]
        score = np.take_along_axis(scores, best, 1)
        row, rank = np.nonzero(score > -np.inf)
        return pd.DataFrame({"query": queries["query"].to_numpy()[row], "entry": entries["entry"].to_numpy()[best[row, rank]], "score": score[row, rank]})

    return search


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, neighbours: int = 5, k: int = 64, sample_rows: int = 8192, recall: float = 0.95,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and the cosine ``score`` of each query's nearest rows.

    ``vectors`` has a ``vec_id`` and an ``embedding``; rows for which ``is_query`` holds are
    the queries, and all others are candidates. Ties go to the smaller ``vec_id``. Vectors
    that are null, zero, of another length than most, or that hold nulls, NaN or infinities
    take no part.

    The index is fitted on at most ``sample_rows`` vectors and holds all. Equal vectors are
    one entry with its smallest ids, so copies never crowd a cell; a large cell is searched
    in several tasks. With fewer rows than centroids the search is exhaustive.
    """
    usable = vectors.where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding", is_query.alias("asks"))
    length = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], result)
    usable = usable.where(F.size("embedding") == length.n)
    smallest = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    entries = stored(
        usable.withColumn("place", smallest).where(F.col("place") <= neighbours + 1).groupBy("embedding")
        .agg(F.min("vec_id").alias("entry"), F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    sample = _unit(entries.orderBy(F.xxhash64("entry"), "entry").limit(sample_rows).select("embedding").toPandas()["embedding"])
    index = fit_index(sample, k, recall, neighbours) if len(sample) > k and length.n > 1 else MultiIndex(sample[:1, :length.n // 2], sample[:1, length.n // 2 :])

    width = len(index.right)
    cell = F.pandas_udf(lambda v: pd.Series(index.cells(_unit(v)) if len(v) else [], dtype="int32"), "int")
    placed = stored(entries.select("entry", "ids", F.col("embedding").alias("vector"), cell("embedding").alias("cell")), "index")
    counts = np.zeros(len(index.left) * width, np.int64)
    for row in placed.groupBy("cell").count().collect():
        counts[row.cell] = row["count"]
    parts = np.maximum(1, np.ceil(counts.reshape(-1, width).sum(1) / GROUP_ENTRIES)).astype(int).tolist()

    def visits(v: pd.Series) -> pd.Series:
        out = []
        for left, right in zip(*index.halves(_unit(v)), strict=True) if len(v) else ():
            found = index.visited(left, right, counts)
            out.append([{"row": int(i), "places": found[found // width == i] % width} for i in np.unique(found // width)])
        return pd.Series(out, dtype=object)

    asked = usable.where("asks").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector")).distinct()
    asked = stored(asked.join(placed.select("vector", F.col("entry").alias("query")), "vector"), "queries")
    distinct = asked.select("query", "vector").distinct()
    query_parts = max(1, math.ceil(distinct.count() / GROUP_QUERIES))
    part_count = F.get(F.lit(parts), F.col("row"))
    visiting = (
        distinct.select("query", "vector", F.explode(F.pandas_udf(visits, "array<struct<row:int,places:array<int>>>")("vector")).alias("v"))
        .select("query", "vector", "v.row", "v.places", F.pmod(F.xxhash64("query"), F.lit(query_parts)).alias("asking"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), part_count - 1)))
    )
    holding = placed.select(
        "entry", "vector", "cell", F.floor(F.col("cell") / width).cast("int").alias("row"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_parts - 1).cast("long"))).alias("asking"),
    ).withColumn("part", F.pmod(F.xxhash64("entry"), part_count).cast("int"))
    keys = ("row", "part", "asking")
    met = holding.groupBy(*keys).cogroup(visiting.groupBy(*keys)).applyInPandas(_searcher(index, neighbours + 1), "query long, entry long, score double")

    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "entry"))
    ranked = met.withColumn("place", best).where(F.col("place") <= neighbours + 1).join(placed.select("entry", "ids"), "entry")
    found = ranked.select("query", F.explode("ids").alias("vec_id"), "score").groupBy("query").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("found"))
    own = asked.join(found, "query").select("query_id", F.slice(F.filter("found", lambda x: x.vec_id != F.col("query_id")), 1, neighbours).alias("found"))
    return own.select("query_id", F.posexplode("found").alias("place", "x")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "x.vec_id", (-F.col("x.far")).alias("score"))
