"""Export jobs: routed and sharded dividend changes, packed corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import market as market_ops
from tidepool.session import scratch_path, stored
from tidepool.sources.packing import pack_files, read_packed
from tidepool.sources.sinks import write_sharded_sorted
from tidepool.sources.tables import read_table

CHANGE_SHARDS = 3


def routed_dividend_changes(events: DataFrame, shards: int = CHANGE_SHARDS) -> DataFrame:
    """Dividend changes with ``route`` (pos/neg) and ``shard`` by symbol initial."""
    return market_ops.routed_changes(market_ops.dividend_changes(events), shards=shards)


def write_routed_changes(changes: DataFrame, path: str, sep: str = "\t") -> None:
    """Text lines ``symbol, date, change`` under ``pos`` and ``neg``, one sorted folder per
    shard; no folder is created for a route without rows."""
    for route in ("pos", "neg"):
        routed = changes.where(F.col("route") == route)
        if not routed.isEmpty():
            write_sharded_sorted(routed, f"{path}/{route}", shard="shard", order=["symbol", "trade_date"],
                                 cols=["symbol", "trade_date", "change"], sep=sep)


def dividend_change_routed_export(spark: SparkSession, tables: str) -> DataFrame:
    """Routed dividend changes, written as text to a fresh folder and returned."""
    changes = stored(routed_dividend_changes(read_table(spark, tables, "dividend_events")), "routed_changes")
    write_routed_changes(changes, scratch_path(spark, "dividend_changes"))
    return changes


def write_inverted_index(index: DataFrame, path: str) -> None:
    """Text lines ``term<TAB>url,url,...`` (no trailing comma), one per term."""
    lines = index.select(F.concat(F.col("term"), F.lit("\t"), F.array_join("urls", ",")).alias("value"))
    lines.write.mode("overwrite").text(path)


def pack_directory(spark: SparkSession, directory: str) -> DataFrame:
    """Pack one directory of small files into a fresh container and read it back."""
    out = scratch_path(spark, "packed")
    pack_files(spark, directory, out)
    files, _ = read_packed(spark, out)
    return files
