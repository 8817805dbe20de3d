"""Bloom filters (Bloom, 1970) over composite keys, built and applied with DataFrames.

Building: every key sets ``hashes`` bit positions ``pmod(xxhash64(key..., i), bits)``;
positions are folded into 64-bit words with a ``bit_or`` aggregate keyed by word index.
The aggregate is partial on the map side, so each task ships at most ``bits / 64`` words
and the saved sketch has at most that many rows, whatever the input size.

Applying: for each hash function, rows are semi-joined with the saved words on the word
index, where the row's bit must be set. Spark broadcasts the words while they are small
and shuffles both sides otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BITS = 10000
DEFAULT_HASHES = 2


def key_positions(keys: list[Column], bits: int, hashes: int) -> Column:
    """The ``hashes`` bit positions of a key, each in ``[0, bits)``."""
    return F.array(*[F.pmod(F.xxhash64(*keys, F.lit(i)), F.lit(bits)) for i in range(hashes)])


def build_key_sketch(df: DataFrame, keys: list[str], bits: int = DEFAULT_BITS, hashes: int = DEFAULT_HASHES) -> DataFrame:
    """``(word_index, word, bits, hashes)``: the set bits of a Bloom filter over ``keys``."""
    if bits < 1 or hashes < 1:
        raise ValueError("bits and hashes must be positive")
    positions = df.select(F.explode(key_positions([F.col(k) for k in keys], bits, hashes)).alias("pos"))
    # A zero word keeps the sketch non-empty (and self-describing) when there are no keys.
    positions = positions.unionByName(df.sparkSession.range(1).select(F.lit(None).cast("long").alias("pos")))
    bit = F.expr("shiftleft(1L, CAST(pos % 64 AS INT))")
    words = positions.groupBy(F.coalesce((F.col("pos") / 64).cast("int"), F.lit(0)).alias("word_index")).agg(
        F.coalesce(F.bit_or(bit), F.lit(0).cast("long")).alias("word")
    )
    return words.select("word_index", "word", F.lit(bits).alias("bits"), F.lit(hashes).alias("hashes"))


def save_sketch(sketch: DataFrame, path: str) -> None:
    """Write a sketch as one small Parquet file."""
    sketch.coalesce(1).write.mode("overwrite").parquet(path)


def filter_by_sketch(spark: SparkSession, df: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Rows of ``df`` whose key passes the saved sketch at ``path``: every added key, and some others."""
    sketch = spark.read.parquet(path)
    made = sketch.select("bits", "hashes").first()
    if made is None:
        raise ValueError(f"empty sketch at {path}")
    words = sketch.select(F.col("word_index").alias("_index"), F.col("word").alias("_word"))
    positions = key_positions([F.col(k) for k in keys], made["bits"], made["hashes"])
    for i in range(made["hashes"]):
        at = F.get(positions, i)
        is_set = F.getbit("_word", (at % 64).cast("int")) == 1
        df = df.join(words, ((at / 64).cast("int") == F.col("_index")) & is_set, "left_semi")
    return df


def false_positive_rate(distinct_keys: int, bits: int, hashes: int) -> float:
    """Expected share of absent keys that pass: ``(1 - exp(-k * D / m)) ** k``."""
    return (1.0 - math.exp(-hashes * distinct_keys / bits)) ** hashes
