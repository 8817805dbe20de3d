"""Dividend files with headers: column order, quoting, unreadable lines and repeated loads."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidepool.functions.parsing import quoted_fields
from tidepool.plans import cli
from tidepool.sources.market import read_dividend_files
from tidepool.sources.text_files import load_table

# Made-up files: one in the usual order with a second header inside, one with other columns between and CRLF ends.
FILES = {
    "a.csv": "exchange,symbol,trade_date,dividend,recorded_at\nNXE,AAA,2021-01-04,0.5,2021-01-05 10:00:00\n\n"
             "exchange,symbol,trade_date,dividend,recorded_at\nNXE,AAA,2021-04-05,0.75,2021-04-06 10:00:00\n"
             "NXE,AAA,2021-04-05,0.25,2021-04-07 10:00:00\nNXE,AAA,2021-02-30,1,2021-04-07 10:00:00\nNXE,AAA,2021-07-05,n/a,2021-04-07 10:00:00\n",
    "b.csv": "recorded_at,note,dividend,\"trade_date\",symbol,exchange\r\n2021-01-05 10:00:00.123456,\"paid, \"\"late\"\"\",1e-7,2021-01-04,BBB,NXE\r\n"
             "2021-01-05 10:00:00,,2.5,2021-02-04,\"B,B\",NXE\r\n2021-01-05 10:00:00,2.5,2021-02-04,BBB,NXE\r\n",
    "c.csv": "NXE,CCC,2021-01-04,0.5,2021-01-05 10:00:00\n",
    "d.csv": "",
}


def _write(folder):
    os.makedirs(folder)
    for name, text in FILES.items():
        with open(f"{folder}/{name}", "w", newline="") as out:
            out.write(text)
    return str(folder)


def test_fields_of_a_line(spark):
    lines = ["a,b", "", ",", '"x,""y""",z,', 'a"b,"c" d', '"open,b']
    got = [r[0] for r in spark.createDataFrame([(s,) for s in lines], "s string").select(quoted_fields(F.col("s"))).collect()]
    assert got == [["a", "b"], [""], ["", ""], ['x,"y"', "z", ""], ['a"b', '"c" d'], ['"open', "b"]]


def test_columns_follow_each_header(spark, tmp_path):
    records, rejected = read_dividend_files(spark, _write(tmp_path / "in"))
    got = sorted((r.symbol, str(r.trade_date), r.dividend, str(r.recorded_at)) for r in records.collect())
    assert got == [
        ("AAA", "2021-01-04", 0.5, "2021-01-05 10:00:00"), ("AAA", "2021-04-05", 0.25, "2021-04-07 10:00:00"),
        ("AAA", "2021-04-05", 0.75, "2021-04-06 10:00:00"), ("B,B", "2021-02-04", 2.5, "2021-01-05 10:00:00"),
        ("BBB", "2021-01-04", 1e-7, "2021-01-05 10:00:00.123456")]
    assert sorted((os.path.basename(r.file), r.line.split(",")[2]) for r in rejected.collect()) == [
        ("a.csv", "2021-02-30"), ("a.csv", "2021-07-05"), ("b.csv", "2021-02-04"), ("c.csv", "2021-01-04")]


def test_job_runs_twice_with_one_result(spark, tmp_path):
    files, out = _write(tmp_path / "in"), f"{tmp_path}/out"
    for _ in range(2):
        assert cli.main(["dividend_file_changes", "--files", files, "--table", "made_up_dividends", "--location", f"{tmp_path}/table",
                         "--quarantine", f"{tmp_path}/rejects", "--output", out, "--sep", ","]) == 0
        assert spark.table("made_up_dividends").count() == 5
        assert spark.read.parquet(f"{tmp_path}/rejects").count() == 4
        lines = sorted(r.value for r in spark.read.text(out).collect())
        assert lines == ["AAA,2021-01-04,0.5", "AAA,2021-04-05,-0.25", "B,B,2021-02-04,2.5"]
    spark.sql("DROP TABLE made_up_dividends")


def test_failed_load_keeps_the_table(spark, tmp_path):
    rows = spark.createDataFrame([("a", "1")], "k string, n string")
    load_table(rows, "made_up_rows", "n int, k string", f"{tmp_path}/t")
    try:
        load_table(rows.select("k", F.raise_error(F.lit("stopped")).alias("n")), "made_up_rows", "n int, k string", f"{tmp_path}/t")
    except Exception as error:
        assert "stopped" in str(error)
    assert [tuple(r) for r in spark.table("made_up_rows").collect()] == [(1, "a")]
    spark.sql("DROP TABLE made_up_rows")
