"""Keyed target tables, merged by "greatest order wins" and kept in buckets such as months.

A target is a folder of versions. Each version holds new files for the buckets that it changed
and a manifest that names, for every bucket, the version with its current files::

    target/data=7/bucket=2021-03/part-*.parquet
    target/manifest=7.json

A manifest appears by one rename after all files are there, so readers see a merge as a whole
or not at all, and an interrupted one leaves the table as it was. Buckets without new rows are
neither read nor written. Files that no manifest names any more stay until ``drop_superseded``
or a retention job removes them. A target has one writer at a time.

Because the winner of a merge is a maximum, merging is idempotent (replaying a batch changes
nothing), commutative (batch order does not matter) and an older record can never replace a
newer one.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "bucket"


class _Folder:
    """The files of one target, through the filesystem layer that Spark itself uses."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.hadoop = spark._jvm.org.apache.hadoop.fs
        self.root = self.hadoop.Path(target)
        self.files = self.root.getFileSystem(spark._jsc.hadoopConfiguration())

    def versions(self, pattern: str) -> list[int]:
        if not self.files.exists(self.root):
            return []
        names = [status.getPath().getName() for status in self.files.listStatus(self.root)]
        return sorted(int(found[1]) for found in (re.fullmatch(pattern, name) for name in names) if found)

    def path(self, name: str):
        return self.hadoop.Path(self.root, name)

    def manifest(self) -> dict | None:
        versions = self.versions(r"manifest=(\d+)\.json")
        if not versions:
            return None
        stream = self.files.open(self.path(f"manifest={versions[-1]}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(self, version: int, manifest: dict) -> None:
        begun = self.path(f"_manifest={version}")
        stream = self.files.create(begun, True)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        if not self.files.rename(begun, self.path(f"manifest={version}.json")):
            raise RuntimeError(f"version {version} of {self.root} was written by someone else")


def month_of(date: Column) -> Column:
    """A bucket per calendar month."""
    return F.date_format(date, "yyyy-MM")


def current_buckets(spark: SparkSession, target: str) -> dict[str, int]:
    """The version that holds each bucket's current files."""
    return (_Folder(spark, target).manifest() or {"buckets": {}})["buckets"]


def read_snapshot(spark: SparkSession, target: str, buckets: list[str] | None = None) -> DataFrame:
    """The current rows of a target, or of some of its buckets."""
    manifest = _Folder(spark, target).manifest()
    if manifest is None:
        raise FileNotFoundError(f"no version in {target}")
    schema = StructType.fromJson(manifest["schema"])
    named = {b: v for b, v in manifest["buckets"].items() if buckets is None or b in buckets}
    if not named:
        return spark.createDataFrame([], schema)
    paths = [f"{target}/data={version}/{BUCKET}={bucket}" for bucket, version in sorted(named.items())]
    return spark.read.schema(schema).parquet(*paths)


def replace_buckets(spark: SparkSession, target: str, rows: DataFrame, bucket: Column) -> int:
    """Publish ``rows`` as the whole new contents of the buckets they belong to.

    ``bucket`` gives text of letters, digits, ``-`` and ``_``. Returns the number of the new version.
    """
    folder = _Folder(spark, target)
    before = folder.manifest() or {"buckets": {}}
    version = max([0, *folder.versions(r"data=(\d+)"), *folder.versions(r"manifest=(\d+)\.json")]) + 1
    path = f"{target}/data={version}"
    # Rebalancing gives small buckets one file each and large ones several.
    placed = rows.withColumn(BUCKET, F.coalesce(bucket.cast("string"), F.lit("none"))).hint("rebalance", BUCKET)
    placed.write.partitionBy(BUCKET).parquet(path)
    written = folder.files.listStatus(folder.path(f"data={version}"))
    names = [status.getPath().getName() for status in written]
    changed = {name.split("=", 1)[1]: version for name in names if name.startswith(f"{BUCKET}=")}
    folder.publish(version, {"schema": rows.schema.jsonValue(), "buckets": before["buckets"] | changed})
    return version


def merge_greatest(spark: SparkSession, target: str, updates: DataFrame, keys: list[str], order: list[str], bucket: Column) -> DataFrame:
    """Merge ``updates`` into ``target``: per key, the row with the greatest ``order`` wins.

    ``bucket`` follows from the keys alone. Only buckets with updates are read and rewritten.
    Returns the merged table, read back from storage.
    """
    name = F.coalesce(bucket.cast("string"), F.lit("none"))
    touched = [r[0] for r in updates.select(name).distinct().collect()]
    known = [b for b in touched if b in current_buckets(spark, target)]
    rows = updates
    if known:
        current = read_snapshot(spark, target, known)
        rows = current.unionByName(updates.select(*current.columns))
    values = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_row"))
    replace_buckets(spark, target, best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]), bucket)
    return read_snapshot(spark, target)


def drop_superseded(spark: SparkSession, target: str, made: list[int]) -> list[int]:
    """Remove those of the versions ``made`` by this run that hold no current files; returns the others."""
    folder = _Folder(spark, target)
    current = set(current_buckets(spark, target).values())
    newest = max(folder.versions(r"manifest=(\d+)\.json"), default=0)
    for version in made:
        if version not in current and version != newest:
            folder.files.delete(folder.path(f"manifest={version}.json"), False)
            folder.files.delete(folder.path(f"data={version}"), True)
    return [v for v in made if v in current or v == newest]
