"""Bloom sketch jobs (by property), routed exports and directory packing (round trips)."""

from __future__ import annotations

import gzip
import math
import os
import tempfile

import pytest

from tidepool.operators.sketch import build_key_sketch, false_positive_rate, filter_by_sketch, save_sketch
from tidepool.plans import export_jobs as ex
from tidepool.plans import market_reports as mr
from tidepool.plans import sketch_jobs as sk
from tidepool.sources.packing import pack_files, read_packed
from tests.conftest import duck_rows, odd_dir, same_rows, tables_dir

FOLDERS = [tables_dir("sf0.01"), odd_dir()]


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
def test_prefilter_has_no_false_negatives_and_few_positives(spark, folder):
    exact = {tuple(r) for r in duck_rows(mr.PRICES_ON_DIVIDEND_DAYS_SQL, folder)}
    passed = [tuple(r) for r in sk.bloom_prefiltered_prices(spark, folder).collect()]
    assert len(passed) == len(set(passed))
    assert exact <= set(passed)
    bars = {tuple(r) for r in duck_rows("SELECT DISTINCT symbol, CAST(trade_date AS DATE), close FROM quotes", folder)}
    assert set(passed) <= bars
    keys = duck_rows("SELECT count(DISTINCT (symbol, trade_date)) FROM dividend_events", folder)[0][0]
    p = false_positive_rate(keys, 10000, 2)
    b = len(bars) - len(exact)
    extra = len(passed) - len(exact)
    assert extra <= b * p + 3 * math.sqrt(b * p * (1 - p)) + 0.01 * b
    n = sk.bloom_false_positive_count(spark, folder).collect()[0]["n"]
    assert n == extra


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
def test_sketch_join_is_exact(spark, folder):
    same_rows(sk.sketch_filtered_dividend_join(spark, folder).collect(), duck_rows(mr.PRICES_ON_DIVIDEND_DAYS_SQL, folder))


def test_sketch_job_writes_and_reports(spark):
    folder = tables_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="sketch-")
    fp = sk.run_sketch_filtered_dividend_join(spark, f"{folder}/quotes.parquet", f"{folder}/dividend_events.parquet",
                                              out + "/sketch", out + "/bars")
    same_rows(spark.read.parquet(out + "/bars").collect(), duck_rows(mr.PRICES_ON_DIVIDEND_DAYS_SQL, folder))
    assert fp == sk.bloom_false_positive_count(spark, folder).collect()[0]["n"]
    assert spark.read.parquet(out + "/sketch").count() <= math.ceil(10000 / 64)


def test_sketch_of_nothing_passes_nothing(spark):
    empty = spark.createDataFrame([], "symbol string, trade_date string")
    path = tempfile.mkdtemp(prefix="empty-sketch-") + "/s"
    save_sketch(build_key_sketch(empty, ["symbol", "trade_date"], 640, 3), path)
    probe = spark.createDataFrame([("A", "2020-01-01")], "symbol string, trade_date string")
    assert filter_by_sketch(spark, probe, ["symbol", "trade_date"], path).count() == 0


def test_routed_export_layout(spark):
    folder = tables_dir("sf0.01")
    events = spark.read.parquet(f"{folder}/dividend_events.parquet")
    changes = ex.routed_dividend_changes(events)
    out = tempfile.mkdtemp(prefix="routed-") + "/out"
    ex.write_routed_changes(changes, out)
    rows = {(r.symbol, r.trade_date, r.change): (r.route, r.shard) for r in changes.collect()}
    seen = 0
    for route in os.listdir(out):
        assert route in ("pos", "neg")
        for shard in os.listdir(os.path.join(out, route)):
            if not shard.startswith("shard="):
                continue
            texts = [n for n in os.listdir(os.path.join(out, route, shard)) if n.startswith("part-")]
            assert len(texts) == 1
            lines = open(os.path.join(out, route, shard, texts[0])).read().splitlines()
            keys = [tuple(ln.split("\t")[:2]) for ln in lines]
            assert keys == sorted(keys)
            for ln in lines:
                sym, day, change = ln.split("\t")
                match = [v for k, v in rows.items() if k[0] == sym and str(k[1]) == day]
                assert match and match[0] == (route, int(shard.split("=")[1]))
                seen += 1
    assert seen == len(rows)
    assert all((c > 0) == (r == "pos") for (_, _, c), (r, _) in rows.items())


def test_pack_keeps_every_file(spark):
    # Made-up small files, including an empty one and hidden names.
    src = tempfile.mkdtemp(prefix="pack-src-")
    files = {"a.txt": b"one\ntwo", "_under": b"x", ".dot": b"\r\n", "empty": b"", "bin": bytes(range(256)),
             "packed.gz": gzip.compress(b"stays compressed")}
    for name, data in files.items():
        with open(os.path.join(src, name), "wb") as handle:
            handle.write(data)
    os.makedirs(os.path.join(src, "nested"))
    out = tempfile.mkdtemp(prefix="pack-out-") + "/c"
    assert pack_files(spark, src, out) == len(files)
    packed, count = read_packed(spark, out)
    assert count == len(files)
    assert {r.filename: bytes(r.contents) for r in packed.collect()} == files


@pytest.mark.parametrize("bits", [2000, 50_000_000])
def test_sketches_of_any_size_keep_every_key(spark, bits):
    folder = tables_dir("sf0.01")
    events = spark.read.parquet(f"{folder}/dividend_events.parquet")
    quotes = spark.read.parquet(f"{folder}/quotes.parquet").dropDuplicates(["symbol", "trade_date"])
    path = tempfile.mkdtemp(prefix="join-sketch-") + "/s"
    save_sketch(build_key_sketch(events, ["symbol", "trade_date"], bits, 3), path)
    keys = ["symbol", "trade_date"]
    passed = filter_by_sketch(spark, quotes, keys, path).select(*keys).collect()
    exact = quotes.join(events.select(*keys), keys, "left_semi").select(*keys).collect()
    assert set(exact) <= set(passed)
    assert len(passed) == len(set(passed))
    if bits > 2000:
        assert len(passed) <= len(exact) + 2
