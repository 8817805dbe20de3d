"""Dividend-key Bloom filter jobs over a folder of tables (``quotes``, ``dividend_events``).

The sketch is built once from the distinct (symbol, trade_date) keys of the dividend
records, saved, and read back by the jobs that filter bars with it. The filter only
speeds up the exact semi join; it never decides the final rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.sketch import DEFAULT_BITS, DEFAULT_HASHES, build_key_sketch, filter_by_sketch, save_sketch
from tidepool.session import scratch_path
from tidepool.sources.market import daily_bars
from tidepool.sources.tables import read_table

KEYS = ["symbol", "trade_date"]


def run_build_dividend_sketch(events: DataFrame, path: str, bits: int = DEFAULT_BITS,
                              hashes: int = DEFAULT_HASHES) -> None:
    """Build and save the Bloom filter of the dividend keys."""
    save_sketch(build_key_sketch(events.select(*KEYS), KEYS, bits, hashes), path)


def build_dividend_sketch(spark: SparkSession, tables: str, bits: int = DEFAULT_BITS,
                          hashes: int = DEFAULT_HASHES) -> DataFrame:
    """The saved sketch of the dividend keys, read back: ``(word_index, word, bits, hashes)``."""
    path = scratch_path(spark, "dividend_sketch")
    run_build_dividend_sketch(read_table(spark, tables, "dividend_events"), path, bits, hashes)
    return spark.read.parquet(path)


def prefilter_bars(spark: SparkSession, bars: DataFrame, sketch_path: str) -> DataFrame:
    """Bars whose (symbol, trade_date) key passes the saved sketch (string date kept)."""
    return filter_by_sketch(spark, bars, KEYS, sketch_path)


def _sketched(spark: SparkSession, tables: str, bits: int, hashes: int) -> tuple[DataFrame, DataFrame]:
    events = read_table(spark, tables, "dividend_events")
    path = scratch_path(spark, "dividend_sketch")
    run_build_dividend_sketch(events, path, bits, hashes)
    bars = daily_bars(read_table(spark, tables, "quotes"))
    return prefilter_bars(spark, bars, path), events


def bloom_prefiltered_prices(spark: SparkSession, tables: str, bits: int = DEFAULT_BITS,
                             hashes: int = DEFAULT_HASHES) -> DataFrame:
    """Bars passing the dividend-key filter: every dividend-day bar plus false positives."""
    passed, _ = _sketched(spark, tables, bits, hashes)
    return passed.select("symbol", F.to_date("trade_date", "yyyy-MM-dd").alias("trade_date"), "close")


def false_positive_keys(passed: DataFrame, events: DataFrame) -> DataFrame:
    """``(n)``: distinct keys that passed the filter but have no dividend record."""
    extra = passed.select(*KEYS).join(events.select(*KEYS).distinct(), KEYS, "left_anti")
    return extra.agg(F.count_distinct(*[F.col(k) for k in KEYS]).alias("n"))


def bloom_false_positive_count(spark: SparkSession, tables: str, bits: int = DEFAULT_BITS,
                               hashes: int = DEFAULT_HASHES) -> DataFrame:
    """Number of distinct bar keys that passed the filter and match no dividend."""
    passed, events = _sketched(spark, tables, bits, hashes)
    return false_positive_keys(passed, events)


def exact_dividend_bars(passed: DataFrame, events: DataFrame, symbol: str | None = None) -> DataFrame:
    """The exact semi join of prefiltered bars with the dividend keys."""
    if symbol is not None:
        passed = passed.where(F.col("symbol") == symbol)
        events = events.where(F.col("symbol") == symbol)
    kept = passed.join(events.select(*KEYS).distinct(), KEYS, "left_semi")
    return kept.select("symbol", F.to_date("trade_date", "yyyy-MM-dd").alias("trade_date"), "close")


def run_sketch_filtered_dividend_join(spark: SparkSession, quotes_path: str, events_path: str, sketch_path: str,
                                      output: str, symbol: str | None = None, bits: int = DEFAULT_BITS,
                                      hashes: int = DEFAULT_HASHES) -> int:
    """The whole dividend-filter job; returns the number of distinct false-positive keys."""
    events = spark.read.parquet(events_path)
    run_build_dividend_sketch(events, sketch_path, bits, hashes)
    quotes = spark.read.parquet(quotes_path)
    if symbol is not None:
        quotes = quotes.where(F.col("symbol") == symbol)
    bars = daily_bars(quotes)
    passed = prefilter_bars(spark, bars, sketch_path)
    exact_dividend_bars(passed, events, symbol).write.mode("overwrite").parquet(output)
    return int(false_positive_keys(passed, events).first()["n"])


def sketch_filtered_dividend_join(spark: SparkSession, tables: str, symbol: str | None = None,
                                  bits: int | None = None, hashes: int = DEFAULT_HASHES) -> DataFrame:
    """Dividend-day bars found through the saved sketch and the exact semi join.

    Unless ``bits`` is given, the sketch has sixteen bits for every dividend key.
    """
    if bits is None:
        key_count = F.approx_count_distinct(F.struct(*KEYS))
        bits = max(DEFAULT_BITS, 16 * read_table(spark, tables, "dividend_events").agg(key_count).first()[0])
    passed, events = _sketched(spark, tables, bits, hashes)
    return exact_dividend_bars(passed, events, symbol)
