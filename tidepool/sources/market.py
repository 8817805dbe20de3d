"""Market inputs: daily bars, dividend records and the raw CSV price feed.

Raw price lines have the layout ``exchange,symbol,date,open,high,low,close,volume,adj_close``.
A line is classified once, in one projection, as skipped (blank or a header), accepted or
rejected; the accepted lines carry typed values. The same classification feeds the ingest
job, the quarantine, the merge into a keyed table and the jobs that start from raw files.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import drop_trailing_cr, is_blank
from tidepool.sources.text_files import read_with_headers

BAR_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume", "adj_close"]

SKIPPED, ACCEPTED, REJECTED = "skipped", "accepted", "rejected"


def daily_bars(quotes: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date); ``trade_date`` stays a ``yyyy-MM-dd`` string.

    Rows that share symbol and date are exact copies, so any one of them represents the
    bar. The de-duplication is a hash aggregate with a map-side partial step, which
    collapses copies before the shuffle even when one bar is copied very many times, and
    its hash partitioning on (symbol, trade_date) is reused by joins on the same keys.
    """
    return quotes.dropDuplicates(["symbol", "trade_date"])


# A well-formed price line: exactly 9 comma fields; date, four plain decimals, digits
# only for the volume and a plain decimal or nothing for adj_close. One pattern checks the
# whole line in a single pass.
_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
PRICE_LINE = (
    r"^[^,]*,[^,]*,[0-9]{4}-[0-9]{2}-[0-9]{2}," + ",".join([_DECIMAL] * 4) + r",[0-9]+,(?:" + _DECIMAL + r")?\z"
)


def classify_price_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status`` (skipped / accepted / rejected) and the typed fields of accepted lines.

    Rules: one trailing carriage return is dropped; blank lines and header lines (first
    comma field ``exchange``) are skipped. Other lines are split at every comma and
    accepted when they have exactly 9 fields, field 2 is a valid ``yyyy-MM-dd`` date,
    open/high/low/close are plain decimals, volume is digits only and adj_close is a
    plain decimal or empty (null). The shape is checked by one pattern over the line;
    only well-formed lines are split and typed.
    """
    text = drop_trailing_cr(F.col(line_col))
    fields = F.split(text, ",", -1)

    def field(i: int) -> Column:
        return F.get(fields, i)

    trade_date = F.try_to_date(field(2), "yyyy-MM-dd")
    volume = field(7).try_cast("bigint")
    shaped = F.coalesce(text.rlike(PRICE_LINE), F.lit(False))
    status = (
        F.when(is_blank(text), F.lit(SKIPPED))
        .when(F.substring_index(text, ",", 1) == "exchange", F.lit(SKIPPED))
        .when(shaped & trade_date.isNotNull() & volume.isNotNull(), F.lit(ACCEPTED))
        .otherwise(F.lit(REJECTED))
    )
    accepted = status == ACCEPTED

    def typed(value: Column) -> Column:
        return F.when(accepted, value)

    return lines.select(
        "*",
        status.alias("status"),
        typed(field(0)).alias("exchange"),
        typed(field(1)).alias("symbol"),
        typed(trade_date).alias("trade_date"),
        typed(field(3).cast("double")).alias("open"),
        typed(field(4).cast("double")).alias("high"),
        typed(field(5).cast("double")).alias("low"),
        typed(field(6).cast("double")).alias("close"),
        typed(volume).alias("volume"),
        typed(F.when(field(8) != "", field(8)).cast("double")).alias("adj_close"),
    )


def accepted_price_lines(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted lines as typed bars (repeats included)."""
    cols = (keep or []) + BAR_COLUMNS
    return classified.where(F.col("status") == ACCEPTED).select(*cols)


def rejected_price_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: rejected lines exactly as stored, with their file and position."""
    return classified.where(F.col("status") == REJECTED).select("file_name", "line_no", "line")


def latest_line_bars(accepted: DataFrame) -> DataFrame:
    """Collapse accepted lines sharing (symbol, trade_date) to the one with the greatest
    (file_name, line_no); ``accepted`` must carry those two columns.

    The winner does not depend on input order or on replaying files, so merging the same
    files again gives the same table.
    """
    values = [c for c in BAR_COLUMNS if c not in ("symbol", "trade_date")]
    best = accepted.groupBy("symbol", "trade_date").agg(
        F.max_by(F.struct(*values), F.struct("file_name", "line_no")).alias("b")
    )
    return best.select("symbol", "trade_date", *[F.col(f"b.{c}").alias(c) for c in values])


DIVIDEND_RECORDS = "exchange string, symbol string, trade_date date, dividend double, recorded_at timestamp_ntz"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_dividend_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed dividend records from comma files with headers, and the lines that can't be read.

    A record needs a ``yyyy-MM-dd`` date, a finite number and a record time.
    """
    columns = ["exchange", "symbol", "trade_date", "dividend", "recorded_at"]
    lines = read_with_headers(spark, path, columns)
    day = F.when(F.col("trade_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("trade_date", "yyyy-MM-dd"))
    amount = F.when(F.col("dividend").rlike(NUMBER), F.col("dividend").try_cast("double"))
    typed = lines.select(
        "file", "line", "exchange", "symbol", day.alias("trade_date"), F.when(F.abs(amount) < math.inf, amount).alias("dividend"),
        F.col("recorded_at").try_cast("timestamp_ntz").alias("recorded_at"))
    readable = F.greatest(*[F.col(c).isNull() for c in ("trade_date", "dividend", "recorded_at")]) == F.lit(False)
    return typed.where(readable).select(*columns), typed.where(~readable).select("file", "line")
