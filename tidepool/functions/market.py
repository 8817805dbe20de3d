"""Scalar market expressions and their SQL registration."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MONEY_FLOW_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION moneyflow("
    "high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT) "
    "RETURNS DOUBLE RETURN (high + low + close) / 3 * volume"
)


def money_flow(high: Column, low: Column, close: Column, volume: Column) -> Column:
    """Typical price times volume: ``(high + low + close) / 3 * volume``, in that order."""
    return (high + low + close) / F.lit(3) * volume


def register_functions(spark: SparkSession) -> None:
    """Make ``moneyflow(high, low, close, volume)`` callable from SQL in this session.

    It is a SQL function, so Catalyst inlines it and no Python worker is involved.
    """
    spark.sql(MONEY_FLOW_FUNCTION)
