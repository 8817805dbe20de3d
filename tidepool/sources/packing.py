"""Packing a directory of small files into one compressed container of
``(filename, contents)`` records, with the file count stored beside it.

Spark's file sources skip empty files and names starting with ``_`` or ``.``; a packer
must keep every file. The data source here lists a directory with Arrow's filesystem layer
(local, HDFS or object stores) and reads groups of files, one group in each task.
"""

from __future__ import annotations

import gc
import sys
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

CONTAINER = "files"
COUNT = "count"
GROUP_FILES = 10_000


def _filesystem(directory: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(directory)


def _spare_loaded_modules() -> None:
    """Leave the modules that a Python worker has loaded out of its garbage collections.

    Spark's workers search all their objects for garbage after every task, which takes far longer
    than reading a few small files. Modules stay loaded anyway. Arrow loads pandas, the largest of
    them, while it converts a worker's first files, so this waits for it.
    """
    if "pandas" in sys.modules and gc.get_freeze_count() == 0:
        gc.freeze()


@dataclass
class FileGroup(InputPartition):
    """Names of files that one task reads."""

    names: list[str]


class _SmallFilesReader(DataSourceReader):
    def __init__(self, directory: str, group_bytes: int, decompress: bool):
        self.directory, self.group_bytes = directory, group_bytes
        self.compression = "detect" if decompress else None

    def partitions(self) -> list[FileGroup]:
        from pyarrow import fs

        filesystem, root = _filesystem(self.directory)
        found = filesystem.get_file_info(fs.FileSelector(root, recursive=False))
        groups, held = [FileGroup([])], 0
        for file in sorted((f for f in found if f.type == fs.FileType.File), key=lambda f: f.base_name):
            names, size = groups[-1].names, file.size or 0
            if names and (held + size > self.group_bytes or len(names) == GROUP_FILES):
                groups.append(FileGroup([]))
                held = 0
            groups[-1].names.append(file.base_name)
            held += size
        return groups

    def read(self, partition: FileGroup) -> Iterator[tuple[str, bytes]]:
        _spare_loaded_modules()
        filesystem, root = _filesystem(self.directory)
        for name in partition.names:
            with filesystem.open_input_stream(f"{root.rstrip('/')}/{name}", compression=self.compression) as stream:
                yield name, stream.read()


class SmallFilesSource(DataSource):
    """Every regular file directly inside the folder given as ``path``, empty and hidden ones too.

    Files go, in name order, into groups of at most ``groupBytes`` bytes and 10,000 files; a
    larger file has a group of its own. Only these groups pass through Spark's driver. With
    ``decompress``, files named like compressed ones (``.gz``) are unpacked while read.
    """

    @classmethod
    def name(cls) -> str:
        return "small_files"

    def schema(self) -> str:
        return "filename string, contents binary"

    def reader(self, schema) -> _SmallFilesReader:
        decompress = self.options.get("decompress", "false").lower() == "true"
        return _SmallFilesReader(self.options["path"], int(self.options.get("groupBytes", 64 << 20)), decompress)


def read_directory_files(spark: SparkSession, directory: str, bytes_per_task: int = 64 << 20,
                         decompress: bool = False) -> DataFrame:
    """Every file of ``directory`` (not recursive) as ``(filename, contents)``, read by tasks
    of at most ``bytes_per_task`` bytes or one file."""
    spark.dataSource.register(SmallFilesSource)
    return spark.read.format(SmallFilesSource.name()).options(groupBytes=bytes_per_task, decompress=decompress).load(directory)


def pack_files(spark: SparkSession, directory: str, out: str, codec: str = "snappy") -> int:
    """Pack ``directory`` into ``out/files`` (compressed Parquet) and ``out/count``.

    Returns the number of files packed.
    """
    files = read_directory_files(spark, directory)
    files.write.mode("overwrite").option("compression", codec).parquet(f"{out}/{CONTAINER}")
    packed = spark.read.parquet(f"{out}/{CONTAINER}")
    count = packed.count()
    spark.createDataFrame([(count,)], "files long").coalesce(1).write.mode("overwrite").parquet(f"{out}/{COUNT}")
    return count


def read_packed(spark: SparkSession, out: str) -> tuple[DataFrame, int]:
    """A packed container and its recorded file count."""
    count = spark.read.parquet(f"{out}/{COUNT}").first()["files"]
    return spark.read.parquet(f"{out}/{CONTAINER}"), int(count)
