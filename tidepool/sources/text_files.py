"""Text-file readers: lines, numbered lines, many small files, delimited files and
key-value lines, plus declared delimited tables.

Schemas are always declared, never inferred.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.functions.parsing import is_blank, quoted_fields
from tidepool.functions.tokens import decode_utf8, split_lines
from tidepool.session import stored
from tidepool.sources.packing import read_directory_files


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line)`` for every line of a text file or folder (LF, CR or CRLF ends)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_lines_numbered(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` with 1-based positions inside each file.

    Large files are read in many splits, so a line's position is the number of lines in
    the file's earlier splits plus its rank inside its own split. The split counts form a
    small table (one row per split); each rank comes from a window over one split, whose
    size the file split size bounds. No file is ever read by a single task as a whole.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_seq"))
    numbered = raw.join(offsets, ["_path", "_block"]).select(
        "file_name", (F.col("_offset") + rank).cast("bigint").alias("line_no"), "line"
    )
    return numbered


def read_small_text_files(spark: SparkSession, directory: str, bytes_per_task: int = 50_000) -> DataFrame:
    """``(filename, line)`` for every file of ``directory``, files grouped into read tasks
    of about ``bytes_per_task`` bytes; empty files and hidden names are included."""
    files = read_directory_files(spark, directory, bytes_per_task=bytes_per_task, decompress=True)
    return files.select("filename", F.explode(split_lines(decode_utf8("contents"))).alias("line"))


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Positional delimited text with a declared schema; quote characters stay literal."""
    return spark.read.csv(path, schema=schema, sep=sep, quote="", header=False, mode="PERMISSIVE")


def read_with_headers(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """``(file, line)`` and the text of each of ``columns`` for the data lines of comma files.

    A header is a line that names all of ``columns``. The first one of a file says where its
    columns stand, so files may order them differently and have others between them. Headers and
    blank lines are skipped wherever they stand. The columns are null where a file has no header
    or a line has not as many fields as the header.
    """
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), place.alias("place"), F.col("value").alias("line"), quoted_fields(F.col("value")).alias("fields"))
    is_header = F.size(F.array_except(F.lit(columns), "fields")) == 0
    # Stored, so that Spark knows its size: one row per file.
    headers = stored(lines.where(is_header).groupBy("file").agg(F.min_by("fields", "place").alias("header")), "headers")
    placed = lines.where(~is_header & ~is_blank(F.col("line"))).join(headers, "file", "left")
    fits = F.size("fields") == F.size("header")
    return placed.select("file", "line", *[
        F.when(fits, F.get("fields", (F.array_position("header", name) - 1).cast("int"))).alias(name) for name in columns])


def key_value(lines: DataFrame, line: str = "line", sep: str = "\t") -> DataFrame:
    """``(key, value)``: each line split at its first separator (value null when absent)."""
    parts = F.split(F.col(line), sep, 2)
    return lines.select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))


def load_table(rows: DataFrame, name: str, ddl: str, location: str) -> DataFrame:
    """Replace the whole contents of the declared catalog table ``name`` by ``rows``.

    The table is declared with the schema ``ddl`` when it does not exist. The rows go to a new
    folder below ``location``, and only then does the table point there: a failed load leaves the
    old contents, and readers never see half a table.
    """
    spark = rows.sparkSession
    path = f"{location}/load-{uuid.uuid4().hex[:12]}"
    schema = StructType.fromDDL(ddl)
    rows.select(*[F.col(field.name).cast(field.dataType) for field in schema]).write.parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{path}'")
    return spark.table(name)
