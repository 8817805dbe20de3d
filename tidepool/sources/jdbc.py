"""Operational database tables over JDBC.

Reads are split into parallel id ranges (one query per range) and project only the
needed columns, so the database returns just those columns. Writes append rows; a
generated id column on the target table numbers them on the database side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_id_ranges(spark: SparkSession, url: str, table: str, columns: list[str], id_column: str,
                   lower: int, upper: int, partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``columns`` of ``table`` in ``partitions`` parallel ranges of ``id_column``.

    ``lower`` and ``upper`` only place the range boundaries; rows outside them are still
    read by the first and last ranges.
    """
    props = dict(properties or {})
    frame = spark.read.jdbc(url, table, column=id_column, lowerBound=lower, upperBound=upper,
                            numPartitions=partitions, properties=props)
    return frame.select(*columns)


def id_bounds(spark: SparkSession, url: str, table: str, id_column: str,
              properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest id, asked of the database in one aggregate query."""
    query = f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_types: str | None = None) -> None:
    """Append ``df`` to ``table``; ``column_types`` declares column types when Spark creates it."""
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))
