"""Versioned wide-column tables kept as append-only Parquet.

A keyed table holds cells ``(row_key, version, <family struct>)``. Writers only append
rows with a new version; nothing is rewritten in place. Readers resolve the latest
version per key, either per row (``latest_rows``) or per cell (``latest_cells``), with
one ``max_by`` aggregate that Spark computes partially on the map side.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_LENGTH = 10


def append_cells(df: DataFrame, path: str, family: str, version: datetime.datetime | None = None) -> datetime.datetime:
    """Append ``df`` (``row_key`` and the ``family`` struct) to the table at ``path``.

    All cells of one call share one version (the current time unless given); a later
    import therefore shadows an earlier one without touching its files.
    """
    stamp = version or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    rows = df.select("row_key", F.lit(stamp).cast("timestamp_ntz").alias("version"), family)
    rows.write.mode("append").parquet(path)
    return stamp


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def latest_rows(cells: DataFrame, family: str) -> DataFrame:
    """Per ``row_key``, the ``family`` struct of the greatest version where it is not null."""
    present = cells.where(F.col(family).isNotNull())
    return present.groupBy("row_key").agg(F.max_by(family, "version").alias(family))


def latest_value(cells: DataFrame, family: str, field: str) -> DataFrame:
    """Per ``row_key``, the latest non-null ``family.field`` cell and its version.

    Keys without such a cell give no row.
    """
    value = F.col(f"{family}.{field}")
    present = cells.where(F.col(family).isNotNull() & value.isNotNull())
    latest = present.groupBy("row_key").agg(
        F.max_by(F.struct(value.alias(field), F.col("version")), "version").alias("c")
    )
    return latest.select("row_key", F.col(f"c.{field}").alias(field), F.col("c.version").alias("version"))


def latest_cells(cells: DataFrame, family: str, fields: list[str]) -> DataFrame:
    """Per ``row_key``, every field at its own latest non-null version.

    Cells of one output row may come from different versions; keys without any non-null
    cell give no row.
    """

    def newest(field: str) -> Column:
        value = F.col(f"{family}.{field}")
        return F.max_by(value, F.when(value.isNotNull(), F.col("version"))).alias(field)

    resolved = cells.where(F.col(family).isNotNull()).groupBy("row_key").agg(*[newest(f) for f in fields])
    return resolved.where(F.greatest(*[F.col(f).isNotNull() for f in fields]))


def key_date(row_key: str = "row_key") -> Column:
    """The date part (first 10 characters) of a date + symbol row key."""
    return F.to_date(F.substring(F.col(row_key), 1, DATE_LENGTH), "yyyy-MM-dd")


def key_symbol(row_key: str = "row_key") -> Column:
    """The symbol part (after the first 10 characters) of a date + symbol row key."""
    return F.expr(f"substring(`{row_key}`, {DATE_LENGTH + 1})")


def date_symbol_key(trade_date: Column, symbol: Column) -> Column:
    """Row key of a daily cell: the 10-character date followed by the symbol."""
    return F.concat(trade_date, symbol)
