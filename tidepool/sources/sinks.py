"""Writers: delimited and formatted text, routed and sharded outputs, globally ordered
files and binary key-value files.

Every writer takes its destination as an argument and writes through Spark's committer,
so a lost executor's partial files are never published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_CODEC = "org.apache.hadoop.io.compress.SnappyCodec"


def as_text(c: Column) -> Column:
    """Render a value for a text line (doubles keep their shortest round-trip form)."""
    return c.cast("string")


def line_of(cols: list[str], sep: str = "\t") -> Column:
    """One text line from several columns joined by ``sep`` (nulls as empty fields)."""
    return F.concat_ws(sep, *[F.coalesce(as_text(F.col(c)), F.lit("")) for c in cols])


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False, mode: str = "overwrite",
                    compression: str | None = None) -> None:
    """Delimited text with a declared separator; quotes are not added."""
    writer = df.write.mode(mode).option("sep", sep).option("header", header).option("quote", "")
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def write_lines(df: DataFrame, path: str, cols: list[str], sep: str = "\t", mode: str = "overwrite",
                compression: str | None = None, partition_by: list[str] | None = None) -> None:
    """One formatted text line per row (``cols`` joined by ``sep``)."""
    out = df.select(line_of(cols, sep).alias("value"), *(partition_by or []))
    writer = out.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_sharded_sorted(df: DataFrame, path: str, shard: str, order: list[str],
                         cols: list[str] | None = None, route: str | None = None, sep: str = "\t",
                         as_text_lines: bool = True) -> None:
    """One output folder per shard value, whose files, by name, follow ``order``.

    Rows go to ranges of shard and order, so a large shard is sorted and written by many tasks and
    a small one gets a single file. Folders are named ``<shard>=<value>``, below a
    ``<route>=<value>`` folder when ``route`` is given. No empty default output is
    created: a folder exists only for values that occur.
    """
    parts = [route, shard] if route else [shard]
    # Sorting by the folder columns first lets the partitioned writer keep this order
    # instead of re-sorting rows by folder (which would not preserve ``order``).
    placed = df.repartitionByRange(*parts, *order).sortWithinPartitions(*parts, *order)
    if as_text_lines:
        write_lines(placed, path, cols or order, sep=sep, partition_by=parts)
    else:
        placed.write.mode("overwrite").partitionBy(*parts).parquet(path)


def write_total_order(df: DataFrame, path: str, key: str, files: int = 5, sep: str = "\t",
                      cols: list[str] | None = None) -> None:
    """``files`` text outputs, each a contiguous key range, together in global key order.

    Range partitioning samples the keys to choose the boundaries; part-file numbers then
    follow key order.
    """
    ordered = df.repartitionByRange(files, F.col(key)).sortWithinPartitions(key)
    write_lines(ordered, path, cols or df.columns, sep=sep)


def write_sequence_pairs(df: DataFrame, path: str, key: str, value_cols: list[str], sep: str = "\t",
                         codec: str = SEQUENCE_CODEC) -> None:
    """Compressed Hadoop SequenceFile of text pairs: ``key`` -> value columns joined by ``sep``.

    This is the one writer that needs the RDD API, since DataFrames have no SequenceFile
    sink; the pairs are formed on the JVM side and only two strings per row cross into
    Python. Part files keep the partition order of ``df``.
    """
    pairs = df.select(as_text(F.col(key)).alias("k"), line_of(value_cols, sep).alias("v"))
    pairs.rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path, compressionCodecClass=codec)


def read_sequence_pairs(spark: SparkSession, path: str) -> DataFrame:
    """A text-pair SequenceFile as a DataFrame ``(key, value)``."""
    return spark.createDataFrame(spark.sparkContext.sequenceFile(path), "key string, value string")

