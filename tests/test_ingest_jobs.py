"""Ingest, merge and keyed-table jobs against SQL statements, replays and round trips."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tidepool.plans import ingest_jobs as ij
from tidepool.sources import keyed
from tests.conftest import duck_rows, odd_dir, same_rows, tables_dir

CASES = [
    (ij.ingest_quote_files, ij.INGEST_QUOTE_FILES_SQL),
    (ij.quote_line_rejects, ij.QUOTE_LINE_REJECTS_SQL),
    (ij.union_quote_feeds, ij.UNION_QUOTE_FEEDS_SQL),
    (ij.merge_quote_lines, ij.MERGE_QUOTE_LINES_SQL),
    (ij.merge_dividend_events, ij.MERGE_DIVIDEND_EVENTS_SQL),
    (ij.quote_file_yearly_summary, ij.QUOTE_FILE_YEARLY_SUMMARY_SQL),
    (ij.quote_file_moving_average, ij.QUOTE_FILE_MOVING_AVERAGE_SQL),
    (ij.closing_price_series, ij.CLOSING_PRICE_SERIES_SQL),
    (ij.upsert_keyed_prices, ij.UPSERT_KEYED_PRICES_SQL),
    (ij.scan_keyed_latest, ij.SCAN_KEYED_LATEST_SQL),
    (ij.scan_keyed_rows, ij.SCAN_KEYED_ROWS_SQL),
    (ij.keyed_max_close, ij.KEYED_MAX_CLOSE_SQL),
]


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    same_rows(job(spark, folder).collect(), duck_rows(sql, folder))


def test_ingest_counts_and_outputs(spark):
    folder = tables_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="ingest-")
    counts = ij.run_ingest_quote_files(spark, f"{folder}/quote_lines.parquet", out + "/prices", out + "/rejects")
    total = spark.read.parquet(f"{folder}/quote_lines.parquet").count()
    assert counts.read == total == counts.skipped + counts.accepted + counts.rejected
    assert spark.read.parquet(out + "/prices").count() == counts.accepted
    assert spark.read.parquet(out + "/rejects").count() == counts.rejected


def test_price_line_rules(spark):
    from tidepool.sources.market import classify_price_lines

    # Made-up raw lines: header, blank, good, CR-terminated, bad close, slash date, short, exponent volume.
    lines = [
        "exchange,symbol,date,open,high,low,close,volume,adj_close",
        "",
        "   ",
        "KVX,AAA,2021-01-04,1.0,2.0,0.5,1.5,100,1.4",
        "KVX,AAA,2021-01-05,1.0,2.0,0.5,1.5,100,\r",
        "KVX,AAA,2021-01-06,1.0,2.0,0.5,n/a,100,1.4",
        "KVX,AAA,2021/01/07,1.0,2.0,0.5,1.5,100,1.4",
        "KVX,AAA,2021-01-08,1.0,2.0",
        "KVX,AAA,2021-01-11,1.0,2.0,0.5,1.5,1e5,1.4",
        "KVX,AAA,2021-02-30,1.0,2.0,0.5,1.5,100,1.4",
        "KVX,AAA,2021-01-12,1.0,2.0,0.5,12,5,100,1.4",
    ]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")
    got = [r.status for r in classify_price_lines(df).orderBy("line_no").collect()]
    assert got == ["skipped", "skipped", "skipped", "accepted", "accepted"] + ["rejected"] * 6


def test_merge_is_idempotent_and_order_free(spark):
    folder = tables_dir("sf0.01")
    events = spark.read.parquet(f"{folder}/dividend_events.parquet")
    early, late = events.where(F.col("recorded_at") < "2019-01-01"), events.where(F.col("recorded_at") >= "2019-01-01")
    a = tempfile.mkdtemp(prefix="merge-") + "/t"
    ij.run_merge_dividend_events(spark, late, a)
    ij.run_merge_dividend_events(spark, early, a)
    merged = ij.run_merge_dividend_events(spark, late, a)
    merged = merged.select("exchange", "symbol", "trade_date", "dividend", "recorded_at").collect()
    same_rows(merged, duck_rows(ij.MERGE_DIVIDEND_EVENTS_SQL, folder))


def test_merge_quote_lines_replay(spark):
    folder = tables_dir("sf0.01")
    lines = spark.read.parquet(f"{folder}/quote_lines.parquet")
    target = tempfile.mkdtemp(prefix="mql-") + "/t"
    ij.run_merge_quote_lines(spark, lines.where(F.col("line_no") % 2 == 0), target, target + "_q")
    ij.run_merge_quote_lines(spark, lines, target, target + "_q")
    again = ij.run_merge_quote_lines(spark, lines.where(F.col("line_no") % 2 == 1), target, target + "_q")
    same_rows(again.select(*ij.BAR_COLUMNS).collect(), duck_rows(ij.MERGE_QUOTE_LINES_SQL, folder))


def test_reimport_keeps_latest_view(spark):
    folder = tables_dir("sf0.01")
    quotes = spark.read.parquet(f"{folder}/quotes.parquet")
    table = tempfile.mkdtemp(prefix="keyed-") + "/t"
    first = ij.run_upsert_keyed_prices(spark, quotes, table).collect()
    second = ij.run_upsert_keyed_prices(spark, quotes, table).collect()
    same_rows(first, second)
    cells = keyed.read_cells(spark, table)
    assert cells.count() == 2 * len(first)
    assert cells.select("version").distinct().count() == 2


def test_latest_cells_mix_versions(spark):
    cells = spark.createDataFrame(
        [
            ("2020-01-02AAA", "2020-01-02 10:00:00", (1.0, 0.5, 0.8, 10.0)),
            ("2020-01-02AAA", "2020-01-02 11:00:00", (None, None, 0.9, None)),
            ("2020-01-02AAA", "2020-01-02 12:00:00", None),
            ("2020-01-03BBB", "2020-01-03 10:00:00", (None, None, None, None)),
        ],
        "row_key string, version string, p struct<high:double,low:double,close:double,vol:double>",
    ).withColumn("version", F.col("version").cast("timestamp_ntz"))
    rows = keyed.latest_cells(cells, "p", ["high", "low", "close", "vol"]).collect()
    assert [(r.row_key, r.high, r.low, r.close, r.vol) for r in rows] == [("2020-01-02AAA", 1.0, 0.5, 0.9, 10.0)]
