"""Randomized properties: sketches never drop a key, exact dividend changes equal a loop,
counts do not depend on how the input is partitioned."""

from __future__ import annotations

import datetime
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators import market as ops
from tidepool.operators import text as text_ops
from tidepool.operators.sketch import build_key_sketch, filter_by_sketch, key_positions, save_sketch
from tests.test_market_cases import exact_changes_by_loop

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
KEYS = st.lists(st.tuples(st.sampled_from(["AAA", "BBB", "CCC", "DDD"]), st.integers(1, 28)), max_size=40)


@SETTINGS
@given(members=KEYS, probes=KEYS, bits=st.integers(64, 2048), hashes=st.integers(1, 4))
def test_sketch_keeps_every_member(spark, members, probes, bits, hashes):
    schema = "symbol string, trade_date string"
    member_df = spark.createDataFrame([(s, f"2020-01-{d:02d}") for s, d in members], schema)
    probe_rows = [(s, f"2020-01-{d:02d}") for s, d in probes + members]
    probe_df = spark.createDataFrame(probe_rows, schema)
    path = tempfile.mkdtemp(prefix="prop-sketch-") + "/s"
    save_sketch(build_key_sketch(member_df, ["symbol", "trade_date"], bits, hashes), path)
    passed = {tuple(r) for r in filter_by_sketch(spark, probe_df, ["symbol", "trade_date"], path).collect()}
    assert {(s, f"2020-01-{d:02d}") for s, d in members} <= passed
    added = member_df.select(F.explode(key_positions([F.col("symbol"), F.col("trade_date")], bits, hashes))).collect()
    asked = probe_df.select("*", key_positions([F.col("symbol"), F.col("trade_date")], bits, hashes).alias("at")).collect()
    assert passed == {(r.symbol, r.trade_date) for r in asked if {(p,) for p in r["at"]} <= {tuple(a) for a in added}}


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["AAA", "BBB"]), st.integers(1, 20),
                               st.sampled_from([0.0, 0.1, 0.1000001, 0.25, 0.5, 1.0]), st.integers(0, 3)),
                     max_size=40),
       eps=st.sampled_from([1e-6, 0.05, 0.3]))
def test_exact_changes_equal_loop(spark, rows, eps):
    events = [("NXE", s, f"2020-01-{d:02d}", v, datetime.datetime(2020, 1, 1, h)) for s, d, v, h in rows]
    df = spark.createDataFrame(events, "exchange string, symbol string, trade_date string, dividend double, "
                                       "recorded_at timestamp_ntz")
    # Equal (symbol, date, time) rows must be copies: keep one value per such key.
    df = df.dropDuplicates(["symbol", "trade_date", "recorded_at"])
    kept = [(r.symbol, r.trade_date, r.dividend, r.recorded_at) for r in df.collect()]
    got = sorted((r.symbol, str(r.trade_date), r.change) for r in ops.dividend_changes_exact(df, eps).collect())
    assert got == sorted(exact_changes_by_loop(kept, eps))


@SETTINGS
@given(lines=st.lists(st.text(alphabet=st.sampled_from(list("ab \\c")), max_size=10), max_size=30),
       parts=st.integers(1, 6))
def test_counts_do_not_depend_on_partitioning(spark, lines, parts):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    one = sorted(tuple(r) for r in text_ops.escaped_word_count(df.coalesce(1)).collect())
    many = sorted(tuple(r) for r in text_ops.escaped_word_count(df.repartition(parts)).collect())
    assert one == many
    total = df.select(F.coalesce(F.sum(F.size(text_ops.escaped_tokens("line"))), F.lit(0)).alias("t")).first().t
    assert sum(n for _, n in one) == total
