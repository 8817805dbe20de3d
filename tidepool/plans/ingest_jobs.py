"""Ingest and export jobs: raw price files, merged keyed targets, versioned wide-column
price tables and binary closing series.

Functions named after a job take ``(spark, tables)`` and return a DataFrame; those that
must write (keyed targets, quarantines, intermediate series) write to a fresh folder
below the session's shared checkpoint folder and return what they wrote, read back. The
``run_*`` functions are the standalone jobs with explicit input and output locations;
``tidepool.plans.cli`` exposes them on the command line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import market as market_ops
from tidepool.operators.tabular import union_sources
from tidepool.session import scratch_path
from tidepool.sources import keyed
from tidepool.sources.market import (
    ACCEPTED,
    BAR_COLUMNS,
    DIVIDEND_RECORDS,
    REJECTED,
    SKIPPED,
    accepted_price_lines,
    classify_price_lines,
    daily_bars,
    latest_line_bars,
    read_dividend_files,
    rejected_price_lines,
)
from tidepool.sources.sinks import read_sequence_pairs, write_sequence_pairs
from tidepool.sources.snapshots import merge_greatest, month_of
from tidepool.sources.tables import read_table
from tidepool.sources.text_files import load_table

PRICE_FAMILY = "p"
PRICE_FIELDS = ["high", "low", "close", "vol"]
PEAK_FAMILY = "info"
QUARANTINE_BUCKETS = 64


# ---------------------------------------------------------------- raw price files


@dataclass
class LoadCounts:
    read: int
    skipped: int
    accepted: int
    rejected: int


def _line_counts(classified: DataFrame) -> tuple[DataFrame, Observation]:
    seen = Observation("price_lines")
    status = F.col("status")
    observed = classified.observe(
        seen,
        F.count(F.lit(1)).alias("read"),
        F.count_if(status == SKIPPED).alias("skipped"),
        F.count_if(status == ACCEPTED).alias("accepted"),
        F.count_if(status == REJECTED).alias("rejected"),
    )
    return observed, seen


def run_ingest_quote_files(spark: SparkSession, lines_path: str, target: str, quarantine: str) -> LoadCounts:
    """Load raw price lines into a typed price table.

    Reads a Parquet table of ``(file_name, line_no, line)``; overwrites ``target`` with the
    accepted rows (typed by a declared schema, never inferred) and ``quarantine`` with the
    rejected lines; returns the counts of lines read, skipped, accepted and rejected,
    gathered while writing (no extra pass over the data).
    """
    classified = classify_price_lines(spark.read.parquet(lines_path))
    observed, seen = _line_counts(classified)
    accepted_price_lines(observed).write.mode("overwrite").parquet(target)
    metrics = seen.get
    rejected_price_lines(classified).write.mode("overwrite").parquet(quarantine)
    return LoadCounts(metrics["read"], metrics["skipped"], metrics["accepted"], metrics["rejected"])


def _quote_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "quote_lines")


def ingest_quote_files(spark: SparkSession, tables: str) -> DataFrame:
    """Typed bars from the raw CSV feed: accepted lines, repeats included, no exchange."""
    return accepted_price_lines(classify_price_lines(_quote_lines(spark, tables)))


_CLASSIFIED_SQL = """
WITH s AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS txt FROM quote_lines),
f AS (SELECT *, string_split(txt, ',') AS x FROM s),
c AS (SELECT *,
        CASE WHEN regexp_full_match(txt, '[ \t\n\r\f\v]*') THEN 'skipped'
             WHEN split_part(txt, ',', 1) = 'exchange' THEN 'skipped'
             WHEN len(x) = 9
              AND regexp_full_match(x[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(x[3], '%Y-%m-%d') IS NOT NULL
              AND regexp_full_match(x[4], '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(x[5], '-?[0-9]+(\\.[0-9]+)?')
              AND regexp_full_match(x[6], '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(x[7], '-?[0-9]+(\\.[0-9]+)?')
              AND regexp_full_match(x[8], '[0-9]+')
              AND (x[9] = '' OR regexp_full_match(x[9], '-?[0-9]+(\\.[0-9]+)?'))
             THEN 'accepted' ELSE 'rejected' END AS status
      FROM f),
a AS (SELECT file_name, line_no, x[1] AS exchange, x[2] AS symbol, TRY_CAST(x[3] AS DATE) AS trade_date,
             TRY_CAST(x[4] AS DOUBLE) AS open, TRY_CAST(x[5] AS DOUBLE) AS high, TRY_CAST(x[6] AS DOUBLE) AS low,
             TRY_CAST(x[7] AS DOUBLE) AS close, TRY_CAST(x[8] AS BIGINT) AS volume,
             TRY_CAST(nullif(x[9], '') AS DOUBLE) AS adj_close
      FROM c WHERE status = 'accepted')
"""

INGEST_QUOTE_FILES_SQL = _CLASSIFIED_SQL + "SELECT symbol, trade_date, open, high, low, close, volume, adj_close FROM a"


def quote_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantine of the price-file load: non-blank, non-header lines that fail parsing."""
    return rejected_price_lines(classify_price_lines(_quote_lines(spark, tables)))


QUOTE_LINE_REJECTS_SQL = _CLASSIFIED_SQL + "SELECT file_name, line_no, line FROM c WHERE status = 'rejected'"


def union_quote_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Bag union of the typed vendor feed (distinct rows) and the accepted raw lines."""
    vendor = read_table(spark, tables, "quotes").distinct().withColumn(
        "trade_date", F.to_date("trade_date", "yyyy-MM-dd")
    )
    raw = accepted_price_lines(classify_price_lines(_quote_lines(spark, tables)), keep=["exchange"])
    return union_sources(vendor.select("exchange", *BAR_COLUMNS), raw)


UNION_QUOTE_FEEDS_SQL = _CLASSIFIED_SQL + """
SELECT exchange, symbol, trade_date, open, high, low, close, volume, adj_close FROM a
UNION ALL
SELECT * FROM (SELECT DISTINCT exchange, symbol, CAST(trade_date AS DATE), open, high, low, close, volume, adj_close
               FROM quotes)
"""


def run_merge_quote_lines(spark: SparkSession, lines: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Upsert raw price lines into a price table keyed by (symbol, trade_date).

    Among accepted lines with one key, the greatest (file_name, line_no) wins, in this
    batch and across earlier merges, so merging the same files again or in another order
    gives the same table. Rejected lines are merged into ``quarantine`` by file and line
    number, so a replay adds none again. Only months with new lines are rewritten.
    """
    classified = classify_price_lines(lines)
    of_file = F.pmod(F.xxhash64("file_name"), F.lit(QUARANTINE_BUCKETS))
    merge_greatest(spark, quarantine, rejected_price_lines(classified), ["file_name", "line_no"], ["line"], of_file)
    accepted = accepted_price_lines(classified, keep=["file_name", "line_no"])
    return merge_greatest(spark, target, accepted, ["symbol", "trade_date"], ["file_name", "line_no"], month_of(F.col("trade_date")))


def merge_quote_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The raw feed merged into a fresh keyed price table, read back."""
    target = scratch_path(spark, "merged_quote_lines")
    merged = run_merge_quote_lines(spark, _quote_lines(spark, tables), target, target + "_rejects")
    return merged.select(*BAR_COLUMNS)


MERGE_QUOTE_LINES_SQL = _CLASSIFIED_SQL + """
SELECT symbol, trade_date, open, high, low, close, volume, adj_close FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY file_name DESC, line_no DESC) AS r FROM a)
WHERE r = 1
"""


def run_merge_dividend_events(spark: SparkSession, events: DataFrame, target: str) -> DataFrame:
    """Upsert dividend records into a table keyed by (symbol, trade_date); the latest
    ``recorded_at`` wins, whatever the order or repetition of batches."""
    rows = events.select(
        "exchange", "symbol", F.to_date("trade_date", "yyyy-MM-dd").alias("trade_date"), "dividend", "recorded_at"
    )
    return merge_greatest(spark, target, rows, ["symbol", "trade_date"], ["recorded_at"], month_of(F.col("trade_date")))


def merge_dividend_events(spark: SparkSession, tables: str) -> DataFrame:
    """All dividend events merged into a fresh keyed table, read back."""
    target = scratch_path(spark, "merged_dividends")
    merged = run_merge_dividend_events(spark, read_table(spark, tables, "dividend_events"), target)
    return merged.select("exchange", "symbol", "trade_date", "dividend", "recorded_at")


MERGE_DIVIDEND_EVENTS_SQL = """
SELECT exchange, symbol, CAST(trade_date AS DATE) AS trade_date, dividend, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY recorded_at DESC) AS r FROM dividend_events)
WHERE r = 1
"""


def run_dividend_file_changes(spark: SparkSession, files: str, table: str, location: str, quarantine: str, eps: float = 1e-6) -> DataFrame:
    """Load dividend files with headers into the declared catalog table ``table`` and report the changes.

    The loaded records replace the table's old ones, so running the job again gives the same result.
    ``location`` is the folder for the table's data. Unreadable lines go to ``quarantine``, which
    is overwritten. Changes are measured against the last reported dividend.
    """
    records, rejected = read_dividend_files(spark, files)
    loaded = load_table(records, table, DIVIDEND_RECORDS, location)
    rejected.write.mode("overwrite").parquet(quarantine)
    events = loaded.withColumn("trade_date", F.date_format("trade_date", "yyyy-MM-dd"))
    return market_ops.dividend_changes_exact(events, eps)


def _line_bars(spark: SparkSession, tables: str) -> DataFrame:
    accepted = accepted_price_lines(classify_price_lines(_quote_lines(spark, tables)), keep=["file_name", "line_no"])
    return latest_line_bars(accepted)


def quote_file_yearly_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The yearly stock summary over the raw CSV feed (latest line per symbol and date).

    Rejected lines are quarantined below the shared folder.
    """
    quote_line_rejects(spark, tables).write.parquet(scratch_path(spark, "yearly_summary_rejects"))
    bars = _line_bars(spark, tables).withColumn("trade_date", F.date_format("trade_date", "yyyy-MM-dd"))
    return market_ops.yearly_stock_summary(bars, read_table(spark, tables, "dividend_events"))


QUOTE_FILE_YEARLY_SUMMARY_SQL = _CLASSIFIED_SQL + """,
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                                  ORDER BY file_name DESC, line_no DESC) AS r FROM a) WHERE r = 1),
d AS (SELECT symbol, CAST(trade_date AS DATE) AS trade_date, arg_max(dividend, recorded_at) AS dividend
      FROM dividend_events GROUP BY symbol, trade_date)
SELECT b.symbol, CAST(year(b.trade_date) AS INTEGER) AS year, max(b.high) AS max_high, min(b.low) AS min_low,
       coalesce(max(d.dividend), 0.0) AS max_dividend
FROM b LEFT JOIN d ON b.symbol = d.symbol AND b.trade_date = d.trade_date
GROUP BY b.symbol, year(b.trade_date)
"""


# ---------------------------------------------------------------- closing series


def closing_series(bars: DataFrame) -> DataFrame:
    """``(symbol, trade_date, close)`` in global symbol/date order (range partitioned)."""
    return bars.select("symbol", "trade_date", "close").repartitionByRange("symbol", "trade_date").sortWithinPartitions(
        "symbol", "trade_date"
    )


def write_closing_series(bars: DataFrame, path: str) -> None:
    """Save the closing series as compressed key-value files: symbol -> date TAB close."""
    write_sequence_pairs(closing_series(bars), path, "symbol", ["trade_date", "close"])


def read_closing_series(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved closing series back as ``(symbol, trade_date string, close)``."""
    pairs = read_sequence_pairs(spark, path)
    value = F.split(F.col("value"), "\t", 2)
    return pairs.select(
        F.col("key").alias("symbol"), F.get(value, 0).alias("trade_date"), F.get(value, 1).cast("double").alias("close")
    )


def closing_price_series(spark: SparkSession, tables: str) -> DataFrame:
    """Each symbol's ordered closing series, saved as binary pairs and read back."""
    path = scratch_path(spark, "closing_series")
    write_closing_series(daily_bars(read_table(spark, tables, "quotes")), path)
    return read_closing_series(spark, path).select(
        "symbol", F.to_date("trade_date", "yyyy-MM-dd").alias("trade_date"), "close"
    )


CLOSING_PRICE_SERIES_SQL = "SELECT DISTINCT symbol, CAST(trade_date AS DATE) AS trade_date, close FROM quotes"


def save_line_closing_series(lines: DataFrame, series_path: str, quarantine: str) -> None:
    """Stage one of the moving-average job over raw price lines: quarantine rejected lines,
    keep the latest accepted line per symbol and date, save the closing series."""
    classified = classify_price_lines(lines)
    rejected_price_lines(classified).write.mode("overwrite").parquet(quarantine)
    bars = latest_line_bars(accepted_price_lines(classified, keep=["file_name", "line_no"]))
    write_closing_series(bars.withColumn("trade_date", F.date_format("trade_date", "yyyy-MM-dd")), series_path)


def run_quote_file_moving_average(spark: SparkSession, lines_path: str, series_path: str, quarantine: str,
                                  output: str, n: int = 50) -> None:
    """The two-stage moving-average job over raw price files.

    Stage one saves the closing series (see ``save_line_closing_series``); stage two reads
    it back and writes the ``n``-bar trailing means.
    """
    save_line_closing_series(spark.read.parquet(lines_path), series_path, quarantine)
    market_ops.moving_average(read_closing_series(spark, series_path), n).write.mode("overwrite").parquet(output)


def quote_file_moving_average(spark: SparkSession, tables: str, n: int = 50) -> DataFrame:
    """50-bar trailing means computed from the raw feed through a saved closing series."""
    base = scratch_path(spark, "quote_file_moving_average")
    save_line_closing_series(_quote_lines(spark, tables), base + "/series", base + "/rejects")
    return market_ops.moving_average(read_closing_series(spark, base + "/series"), n)


QUOTE_FILE_MOVING_AVERAGE_SQL = _CLASSIFIED_SQL + """,
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                                  ORDER BY file_name DESC, line_no DESC) AS r FROM a) WHERE r = 1),
ma AS (SELECT symbol, trade_date,
             CAST(sum(CAST(close AS DECIMAL(28, 8))) OVER w AS DOUBLE) / 50 AS mean,
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT symbol, trade_date AS end_date, mean FROM ma WHERE rn >= 50
"""


# ---------------------------------------------------------------- keyed price tables


def price_cells_of(bars: DataFrame) -> DataFrame:
    """Bars as keyed cells: row key date + symbol, family ``p`` (high, low, close, vol)."""
    return bars.select(
        keyed.date_symbol_key(F.col("trade_date"), F.col("symbol")).alias("row_key"),
        F.struct(
            F.col("high"), F.col("low"), F.col("close"), F.col("volume").cast("double").alias("vol")
        ).alias(PRICE_FAMILY),
    )


def run_upsert_keyed_prices(spark: SparkSession, quotes: DataFrame, table: str) -> DataFrame:
    """Append the bars of ``quotes`` to the keyed table as a new version; returns the
    latest-version view of the table."""
    keyed.append_cells(price_cells_of(daily_bars(quotes)), table, PRICE_FAMILY)
    return keyed.latest_rows(keyed.read_cells(spark, table), PRICE_FAMILY)


def upsert_keyed_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Daily bars imported into a fresh keyed price table; its latest-version view."""
    return run_upsert_keyed_prices(spark, read_table(spark, tables, "quotes"), scratch_path(spark, "keyed_prices"))


UPSERT_KEYED_PRICES_SQL = """
SELECT DISTINCT trade_date || symbol AS row_key,
       {'high': high, 'low': low, 'close': close, 'vol': CAST(volume AS DOUBLE)} AS p
FROM quotes
"""


def scan_latest_close(cells: DataFrame) -> DataFrame:
    """Latest non-null close per row key with its date, symbol and version."""
    latest = keyed.latest_value(cells, PRICE_FAMILY, "close")
    return latest.select(
        "row_key", keyed.key_date().alias("trade_date"), keyed.key_symbol().alias("symbol"), "close", "version"
    )


def scan_keyed_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Latest non-null closing-price cell of each row key of ``price_cells``."""
    return scan_latest_close(read_table(spark, tables, "price_cells"))


SCAN_KEYED_LATEST_SQL = """
SELECT row_key, CAST(substr(row_key, 1, 10) AS DATE) AS trade_date, substr(row_key, 11) AS symbol,
       arg_max(p.close, version) AS close, max(version) AS version
FROM price_cells WHERE p IS NOT NULL AND p.close IS NOT NULL GROUP BY row_key
"""


def scan_keyed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """``price_cells`` as rows, each cell at its own latest non-null version."""
    resolved = keyed.latest_cells(read_table(spark, tables, "price_cells"), PRICE_FAMILY, PRICE_FIELDS)
    return resolved.select(
        "row_key", keyed.key_date().alias("trade_date"), keyed.key_symbol().alias("symbol"), *PRICE_FIELDS
    )


SCAN_KEYED_ROWS_SQL = """
WITH c AS (SELECT row_key, version, p.high AS high, p.low AS low, p.close AS close, p.vol AS vol
           FROM price_cells WHERE p IS NOT NULL),
r AS (SELECT row_key,
             arg_max(high, version) FILTER (WHERE high IS NOT NULL) AS high,
             arg_max(low, version) FILTER (WHERE low IS NOT NULL) AS low,
             arg_max(close, version) FILTER (WHERE close IS NOT NULL) AS close,
             arg_max(vol, version) FILTER (WHERE vol IS NOT NULL) AS vol
      FROM c GROUP BY row_key)
SELECT row_key, CAST(substr(row_key, 1, 10) AS DATE) AS trade_date, substr(row_key, 11) AS symbol,
       high, low, close, vol
FROM r WHERE high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL OR vol IS NOT NULL
"""


def run_keyed_max_close(spark: SparkSession, cells: DataFrame, peaks_table: str) -> DataFrame:
    """Per symbol, the highest latest close and its first date, appended to ``peaks_table``
    under row key symbol (family ``info`` with close and date); returns the stored peaks."""
    latest = scan_latest_close(cells)
    peaks = market_ops.max_close(latest.withColumn("trade_date", F.date_format("trade_date", "yyyy-MM-dd")))
    peak_cells = peaks.select(
        F.col("symbol").alias("row_key"),
        F.struct(F.col("max_close").alias("close"), F.date_format("trade_date", "yyyy-MM-dd").alias("date")).alias(
            PEAK_FAMILY
        ),
    )
    keyed.append_cells(peak_cells, peaks_table, PEAK_FAMILY)
    stored = keyed.latest_rows(keyed.read_cells(spark, peaks_table), PEAK_FAMILY)
    return stored.select(
        F.col("row_key").alias("symbol"),
        F.col(f"{PEAK_FAMILY}.close").alias("max_close"),
        F.to_date(F.col(f"{PEAK_FAMILY}.date"), "yyyy-MM-dd").alias("trade_date"),
    )


def keyed_max_close(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol of ``price_cells``: highest latest close and its first date, written back
    to a fresh keyed table and read from it."""
    return run_keyed_max_close(spark, read_table(spark, tables, "price_cells"), scratch_path(spark, "keyed_peaks"))


KEYED_MAX_CLOSE_SQL = """
WITH l AS (SELECT row_key, arg_max(p.close, version) AS close FROM price_cells
           WHERE p IS NOT NULL AND p.close IS NOT NULL GROUP BY row_key),
s AS (SELECT substr(row_key, 11) AS symbol, CAST(substr(row_key, 1, 10) AS DATE) AS trade_date, close FROM l)
SELECT symbol, max(close) AS max_close, min(trade_date) FILTER (WHERE close = top) AS trade_date
FROM (SELECT *, max(close) OVER (PARTITION BY symbol) AS top FROM s) GROUP BY symbol
"""
