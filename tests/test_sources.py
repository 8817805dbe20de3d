"""Readers and writers: round trips in fresh folders."""

from __future__ import annotations

import gc
import gzip
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tidepool.sources import sinks, text_files
from tidepool.sources.packing import SmallFilesSource, read_directory_files


def _folder() -> str:
    return tempfile.mkdtemp(prefix="src-")


def test_numbered_lines_and_small_files(spark):
    src = _folder()
    # Made-up files with mixed line ends, an empty file and hidden names.
    files = {"a.txt": "x y\r\nz\n", "b.txt": "one\rtwo", "_c": "hidden line\n", ".d": "", "e": "\n\n"}
    for name, text in files.items():
        with open(os.path.join(src, name), "w", newline="") as handle:
            handle.write(text)
    numbered = text_files.read_lines_numbered(spark, src).collect()
    got = sorted((r.file_name, r.line_no, r.line) for r in numbered)
    assert ("a.txt", 1, "x y") in got and ("a.txt", 2, "z") in got and ("b.txt", 2, "two") in got
    small = text_files.read_small_text_files(spark, src, bytes_per_task=8).collect()
    assert sorted((r.filename, r.line) for r in small) == sorted(
        [("a.txt", "x y"), ("a.txt", "z"), ("b.txt", "one"), ("b.txt", "two"), ("_c", "hidden line"), ("e", ""), ("e", "")]
    )
    by_task = read_directory_files(spark, src, bytes_per_task=8).select("filename", F.spark_partition_id()).collect()
    # Sizes in name order: .d 0, _c 12, a.txt 7, b.txt 7, e 2; no group holds more than 8 bytes but for a single file.
    assert sorted(map(tuple, by_task)) == [(".d", 0), ("_c", 1), ("a.txt", 2), ("b.txt", 3), ("e", 4)]
    with gzip.open(os.path.join(src, "f.gz"), "wt") as handle:
        handle.write("unpacked")
    assert ("f.gz", "unpacked") in [tuple(r) for r in text_files.read_small_text_files(spark, src).select("filename", "line").collect()]


def test_folder_without_files(spark):
    assert read_directory_files(spark, _folder()).collect() == []


def test_reading_files_spares_loaded_modules():
    src = _folder()
    with open(os.path.join(src, "a"), "w") as handle:
        handle.write("x")
    reader = SmallFilesSource({"path": src}).reader(None)
    gc.unfreeze()
    try:
        assert [row for group in reader.partitions() for row in reader.read(group)] == [("a", b"x")]
        assert not any(module is pd for module in gc.get_objects())
    finally:
        gc.unfreeze()


def test_delimited_round_trip(spark):
    df = spark.createDataFrame([("a", 1, 2.5), ("b\"q", 2, None)], "k string, n int, x double")
    out = _folder() + "/t"
    sinks.write_delimited(df, out, sep="\t")
    back = text_files.read_delimited(spark, out, "k string, n int, x double", sep="\t")
    assert sorted(back.collect()) == sorted(df.collect())
    out2 = _folder() + "/h"
    sinks.write_delimited(df, out2, sep=",", header=True)
    back2 = text_files.read_with_headers(spark, out2, ["x", "k"])
    assert sorted((r.k, r.x) for r in back2.collect()) == [("a", "2.5"), ('b"q', "")]


def test_key_value_split_at_first_tab(spark):
    lines = spark.createDataFrame([("k\tv\tw",), ("only",)], "line string")
    assert [tuple(r) for r in text_files.key_value(lines).collect()] == [("k", "v\tw"), ("only", None)]


def test_sequence_pairs_round_trip(spark):
    df = spark.createDataFrame([("A", "2020-01-01", 1.5), ("B", "2020-01-02", 2.25)], "symbol string, d string, c double")
    out = _folder() + "/seq"
    sinks.write_sequence_pairs(df, out, "symbol", ["d", "c"])
    assert sorted(tuple(r) for r in sinks.read_sequence_pairs(spark, out).collect()) == [
        ("A", "2020-01-01\t1.5"), ("B", "2020-01-02\t2.25")]


def test_total_order_files(spark):
    df = spark.range(1000).select(F.format_string("k%04d", (F.col("id") * 7919) % 1000).alias("k"), F.col("id"))
    out = _folder() + "/o"
    sinks.write_total_order(df, out, "k", files=5, cols=["k"])
    parts = sorted(n for n in os.listdir(out) if n.startswith("part-"))
    keys = [ln for p in parts for ln in open(os.path.join(out, p)).read().splitlines()]
    assert len(parts) == 5 and keys == sorted(keys) and len(keys) == 1000


def test_a_large_shard_is_written_by_many_tasks(spark):
    rows = spark.range(5000).select((F.col("id") % 10 == 0).cast("int").alias("shard"), F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    out = _folder() + "/shards"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_sharded_sorted(rows, out, "shard", ["k"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for shard, size in ((0, 4500), (1, 500)):
        folder = f"{out}/shard={shard}"
        parts = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
        keys = [ln for p in parts for ln in open(os.path.join(folder, p)).read().splitlines()]
        assert keys == sorted(keys) and len(keys) == size and (len(parts) > 3 or shard)


def test_load_table_overwrites(spark):
    src = _folder()
    with open(os.path.join(src, "p.csv"), "w") as handle:
        # Made-up price rows.
        handle.write("NXE,AAA,2020-01-02,1.5\nNXE,BBB,2020-01-03,2.5\n")
    ddl, location = "exchange STRING, symbol STRING, day STRING, close DOUBLE", _folder() + "/tbl"
    for _ in range(2):
        table = text_files.load_table(text_files.read_delimited(spark, src, ddl), "prices_loaded", ddl, location)
        assert table.count() == 2
    spark.sql("DROP TABLE prices_loaded")


def test_numbered_lines_across_splits(spark):
    src = _folder()
    # A made-up file large enough to be read in many splits.
    lines = [f"line {i} " + "x" * (i % 17) for i in range(3000)]
    with open(os.path.join(src, "big.txt"), "w") as handle:
        handle.write("\n".join(lines) + "\n")
    with open(os.path.join(src, "small.txt"), "w") as handle:
        handle.write("a\nb")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = text_files.read_lines_numbered(spark, src).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = sorted((r.line_no, r.line) for r in got if r.file_name == "big.txt")
    assert big == [(i + 1, ln) for i, ln in enumerate(lines)]
    assert sorted((r.line_no, r.line) for r in got if r.file_name == "small.txt") == [(1, "a"), (2, "b")]
