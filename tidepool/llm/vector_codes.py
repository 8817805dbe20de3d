"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds over parts that live with their entry. Parts are spread
by position, entry and, for entries with many members, a salt; the task that holds the members
of an entry sums them. After a round only the parts whose entry changed are shuffled, and the
others stay in the files where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.integer_vectors import GroupSums, floored_means, integer_vector, matrix
from tidepool.session import stored

OWNED_PARTS = 100_000
PLACED = "row long, position int, part array<int>, entry int, error long, moved boolean"


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``x`` to every entry, as 64-bit integers."""
    largest = max(int(abs(x).max()), int(abs(entries).max()))
    if 4 * x.shape[1] * largest**2 < 2**53:  # Doubles hold every intermediate result exactly.
        a, b = x.astype(np.float64), entries.astype(np.float64)
        return ((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)).astype(np.int64)
    return sum((a[:, None] - b) ** 2 for a, b in zip(x.T, entries.T, strict=True))


def _placing(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                position, x = batch["position"].to_numpy(), matrix(batch["part"])
                entry, error = np.zeros(len(x), np.int32), np.zeros(len(x), np.int64)
                for p in np.unique(position):
                    here = position == p
                    distances = squared_distances(x[here], codebooks[p])
                    entry[here], error[here] = distances.argmin(1), distances.min(1)
                moved = entry != batch["entry"].to_numpy()
                yield pa.record_batch({
                    "row": batch["row"], "position": batch["position"], "part": batch["part"],
                    "entry": pa.array(entry), "error": pa.array(error), "moved": pa.array(moved),
                })

    return place


def _member_sums(entries: int, positions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = GroupSums(entries * positions)
        for batch in batches:
            if len(batch):
                gathered.add(matrix(batch["part"]), batch["position"].to_numpy() * entries + batch["entry"].to_numpy())
        yield from gathered.rows()

    return sums


def _at_owners(placed: DataFrame, entries: int, positions: int) -> DataFrame:
    """``placed``, after the parts that changed their entry have moved to that entry's owners."""
    owners = [1] * (entries * positions)
    for r in placed.groupBy("position", "entry").count().collect():
        owners[r.position * entries + r.entry] += r["count"] // OWNED_PARTS
    salt = F.pmod(F.xxhash64("row"), F.get(F.lit(owners), F.col("position") * entries + F.col("entry")))
    movers = placed.where("moved").repartition("position", "entry", salt)
    return placed.where("not moved").unionByName(stored(movers, "moved-parts"))


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
) -> tuple[DataFrame, np.ndarray]:
    """Every usable vector as ``parts`` codebook entries, and the codebooks [part, entry, component].

    The table has ``source`` (a struct of all columns but ``embedding``), ``code`` (entry numbers
    in part order) and ``error`` (squared distances to the entries, summed). A component ``x``
    counts as ``floor(scale * x)``. Vectors that are null, hold nulls, NaN or infinities, or
    have another length than most (of those lengths that can be cut into equal parts) take no part.

    Codebooks start as the parts of the vectors with the smallest ``vec_id`` (null last, ties by
    the vector itself); with fewer vectors they have fewer entries. Each round assigns
    all parts, then moves every entry with members to their floored mean; a last assignment
    follows. Ties go to the smaller entry number.
    """
    others = [F.col(f"`{name}`") for name in vectors.columns if name != "embedding"]
    usable = vectors.select(F.struct(*others).alias("source"), integer_vector(F.col("embedding"), scale).alias("x"))
    usable = stored(usable.where("x is not null").withColumn("row", F.monotonically_increasing_id()), "integer-vectors")
    lengths = usable.groupBy(F.size("x").alias("n")).count().where((F.col("n") > 0) & (F.col("n") % parts == 0))
    length = lengths.orderBy(F.desc("count"), "n").first()
    length = length.n if length else parts
    usable = usable.where(F.size("x") == length)
    start = usable.orderBy(F.col("source.vec_id").asc_nulls_last(), "x").select("x").limit(entries).collect()
    width = length // parts
    codebooks = np.array([r.x for r in start], np.int64).reshape(len(start), parts, width).transpose(1, 0, 2)

    cut = F.array(*[F.slice("x", i * width + 1, width) for i in range(parts)])
    unplaced = usable.select("row", F.posexplode(cut).alias("position", "part"), F.lit(-1).alias("entry"))
    placed = stored(unplaced.mapInArrow(_placing(codebooks), PLACED), "placed-parts", ("moved",))
    for _ in range(rounds if start else 0):
        members = _at_owners(placed, len(start), parts)
        sums = members.select("position", "entry", "part").mapInArrow(_member_sums(len(start), parts), GroupSums.COLUMNS)
        codebooks = floored_means(sums, codebooks.reshape(-1, width)).reshape(codebooks.shape)
        placed = stored(members.select("row", "position", "part", "entry").mapInArrow(_placing(codebooks), PLACED), "placed-parts", ("moved",))
    codes = placed.groupBy("row").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "entry"))), lambda p: p.entry).alias("code"), F.sum("error").alias("error"))
    return usable.select("row", "source").join(codes, "row").drop("row"), codebooks
