"""Hand-worked market cases, loop-equivalence properties and plan checks."""

from __future__ import annotations


import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidepool.operators import market as ops
from tidepool.plans import market_reports as mr
from tests.conftest import duck_rows, odd_dir, same_rows, tables_dir

BAR = "symbol string, trade_date string, open double, high double, low double, close double, volume bigint, adj_close double"
EVENT = "exchange string, symbol string, trade_date string, dividend double, recorded_at timestamp_ntz"


def bars(spark, closes, symbol="AAA", volumes=None):
    volumes = volumes or [100] * len(closes)
    rows = [(symbol, f"2020-01-{i + 1:02d}", c, c, c, c, v, c) for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, BAR)


def events(spark, dividends, symbol="AAA"):
    import datetime

    rows = [("NXE", symbol, f"2020-01-{i + 1:02d}", d, datetime.datetime(2020, 1, 1)) for i, d in enumerate(dividends)]
    return spark.createDataFrame(rows, EVENT)


def test_moving_average_full_windows_only(spark):
    df = bars(spark, [1.0, 2.0, 3.0, 4.0]).unionByName(bars(spark, [5.0, 6.0], symbol="BBB"))
    got = sorted((r.symbol, str(r.end_date), r.mean) for r in ops.moving_average(df, 3).collect())
    assert got == [("AAA", "2020-01-03", 2.0), ("AAA", "2020-01-04", 3.0)]


def test_dividend_changes_cases(spark):
    got = [(str(r.trade_date), r.change) for r in ops.dividend_changes(events(spark, [0.25, 0.25, 0.5, 0.125])).orderBy("trade_date").collect()]
    assert got == [("2020-01-01", 0.25), ("2020-01-03", 0.25), ("2020-01-04", -0.375)]
    exact = ops.dividend_changes_exact(events(spark, [1.0, 1.25, 1.5]), eps=0.3).orderBy("trade_date").collect()
    assert [(str(r.trade_date), r.change) for r in exact] == [("2020-01-01", 1.0), ("2020-01-03", 0.5)]
    lagged = ops.dividend_changes(events(spark, [1.0, 1.25, 1.5]), eps=0.3).collect()
    assert [str(r.trade_date) for r in lagged] == ["2020-01-01"]


def test_on_balance_volume_case(spark):
    df = bars(spark, [10.0, 11.0, 11.0, 9.0], volumes=[100, 50, 70, 30])
    got = [r.obv for r in ops.on_balance_volume(df).orderBy("trade_date").collect()]
    assert got == [100, 150, 150, 120]


@pytest.mark.parametrize("closes,n,days", [([5, 9, 7, 9, 8], 3, [2, 3, 4]), ([5, 6, 9], 3, [3]),
                                           ([-1, -2, -3, -4, -5], 3, [1, 2, 3]), ([5, 9, 7], 0, [2])])
def test_peak_window_cases(spark, closes, n, days):
    got = [int(str(r.trade_date)[-2:]) for r in ops.peak_window(bars(spark, [float(c) for c in closes]), n).orderBy("trade_date").collect()]
    assert got == days


def test_max_close_first_date(spark):
    # Made-up closes for one symbol.
    df = spark.createDataFrame([("AAA", "2020-01-02", 90.0), ("AAA", "2020-01-30", 10.0), ("AAA", "2020-02-03", 90.0)],
                               "symbol string, trade_date string, close double")
    r = ops.max_close(df).collect()[0]
    assert (r.max_close, str(r.trade_date)) == (90.0, "2020-01-02")


def test_latest_dividend_wins_and_semi_join_never_multiplies(spark):
    import datetime

    one_bar = bars(spark, [3.0])
    # Made-up dividend record and its later correction.
    ev = spark.createDataFrame([("NXE", "AAA", "2020-01-01", 0.25, datetime.datetime(2020, 1, 1)),
                                ("NXE", "AAA", "2020-01-01", 0.5, datetime.datetime(2020, 1, 2))], EVENT)
    assert [r.dividend for r in ops.dividend_day_prices(one_bar, ev).collect()] == [0.5]
    assert ops.prices_on_dividend_days(one_bar, ev).count() == 1


def test_yearly_summary_without_dividends_is_zero(spark):
    got = ops.yearly_stock_summary(bars(spark, [1.0, 2.0]), events(spark, [], symbol="ZZZ")).collect()
    assert [(r.symbol, r.year, r.max_dividend) for r in got] == [("AAA", 2020, 0.0)]


def exact_changes_by_loop(rows, eps):
    latest = {}
    for sym, day, div, at in rows:
        if (sym, day) not in latest or at >= latest[(sym, day)][1]:
            latest[(sym, day)] = (div, at)
    out = []
    for sym in sorted({s for s, _ in latest}):
        base = 0.0
        for day in sorted(d for s, d in latest if s == sym):
            change = latest[(sym, day)][0] - base
            if abs(change) > eps:
                out.append((sym, day, change))
                base = latest[(sym, day)][0]
    return out


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("eps", [1e-6, 0.3])
def test_exact_changes_equal_a_loop(spark, folder, eps):
    raw = spark.read.parquet(f"{folder}/dividend_events.parquet").collect()
    expected = exact_changes_by_loop([(r.symbol, r.trade_date, r.dividend, r.recorded_at) for r in raw], eps)
    got = mr.dividend_changes_exact(spark, folder, eps).collect()
    same_rows([(r.symbol, str(r.trade_date), r.change) for r in got], expected)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(closes=st.lists(st.integers(min_value=0, max_value=50), min_size=0, max_size=30),
       n=st.integers(min_value=1, max_value=6), parts=st.integers(min_value=1, max_value=5))
def test_windows_equal_loops(spark, closes, n, parts):
    df = bars(spark, [float(c) for c in closes], volumes=list(range(1, len(closes) + 1))).repartition(parts)
    ma = [r.mean for r in ops.moving_average(df, n).orderBy("end_date").collect()]
    assert ma == [sum(closes[i - n + 1 : i + 1]) / n for i in range(n - 1, len(closes))]
    obv, prev, total = [], 0.0, 0
    for c, v in zip(closes, range(1, len(closes) + 1)):
        total += v if c > prev else -v if c < prev else 0
        obv.append(total)
        prev = c
    assert [r.obv for r in ops.on_balance_volume(df).orderBy("trade_date").collect()] == obv
    top = max([c for c in closes if c > 0], default=None)
    start = closes.index(top) if top is not None else 0
    window = [r.close for r in ops.peak_window(df, n).orderBy("trade_date").collect()]
    assert window == [float(c) for c in closes[start : start + n]]


def test_money_flow_limited_rows_are_true_bars(spark):
    folder = tables_dir("sf0.01")
    got = mr.money_flow_limited(spark, folder, limit=500).collect()
    truth = {(r[0], r[1]): r[2] for r in duck_rows(mr.MONEY_FLOW_SQL, folder)}
    assert len(got) == 500 and len({(r.symbol, r.trade_date) for r in got}) == 500
    for r in got:
        assert (r.money_flow is None and truth[(r.symbol, r.trade_date)] is None) or r.money_flow == truth[(r.symbol, r.trade_date)]
    everything = mr.money_flow_limited(spark, folder, limit=10**9).count()
    assert everything == len(truth)


def test_money_flow_is_callable_from_sql(spark):
    from tidepool.functions.market import register_functions

    register_functions(spark)
    assert spark.sql("SELECT moneyflow(1.0, 2.0, 3.0, 10) AS m").first().m == 20.0


def test_symbol_on_balance_volume_in_date_order(spark):
    folder = tables_dir("sf0.01")
    symbol = duck_rows("SELECT min(symbol) FROM quotes", folder)[0][0]
    got = mr.symbol_on_balance_volume(spark, folder, symbol).collect()
    expected = [r for r in duck_rows(mr.ON_BALANCE_VOLUME_SQL, folder) if r[0] == symbol]
    assert [(r.trade_date, r.obv) for r in got] == sorted((r[1], r[2]) for r in expected)
    assert mr.symbol_on_balance_volume(spark, folder, "NO_SUCH").count() == 0
    assert [tuple(r) for r in mr.symbol_on_balance_volume(spark, folder).collect()] == duck_rows(
        mr.SYMBOL_ON_BALANCE_VOLUME_SQL, folder)


def plan_text(df) -> str:
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_plans(spark):
    from tidepool.plans import tabular_reports

    folder = tables_dir("sf0.01")
    joined = plan_text(mr.dividend_day_prices(spark, folder))
    assert "Python" not in joined and "BroadcastHashJoin" in joined
    assert "TakeOrderedAndProject" in plan_text(tabular_reports.top_visitors(spark, folder))
    yearly = plan_text(mr.yearly_stock_summary(spark, folder))
    assert "PushedFilters" in yearly and "ReadSchema: struct<symbol:string,trade_date:string,high:double,low:double>" in yearly


def test_results_do_not_depend_on_partitioning(spark):
    folder = tables_dir("sf0.01")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = mr.moving_average_50(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    same_rows(few, mr.moving_average_50(spark, folder).collect())


def test_yield_looks_back_to_the_last_bar(spark):
    bars = spark.createDataFrame(
        [("A", "2020-01-03", 20.0), ("A", "2020-01-06", 25.0), ("A", "2020-01-07", 0.0)], "symbol string, trade_date string, close double")
    paid = [("A", "2020-01-02", 0.1, 1), ("A", "2020-01-05", 0.4, 1), ("A", "2020-01-05", 0.5, 2), ("A", "2020-01-06", 0.5, 1),
            ("A", "2020-01-08", 0.5, 1), ("B", "2020-01-06", 0.0, 1)]
    events = spark.createDataFrame(paid, "symbol string, trade_date string, dividend double, recorded_at int")
    got = {(r.symbol, str(r.trade_date)): (r.dividend, r.close, r.dividend_yield) for r in ops.dividend_yields(bars, events).collect()}
    assert got == {
        ("A", "2020-01-02"): (0.1, None, None), ("A", "2020-01-05"): (0.5, 20.0, 0.025), ("A", "2020-01-06"): (0.5, 25.0, 0.02),
        ("A", "2020-01-08"): (0.5, 0.0, None), ("B", "2020-01-06"): (0.0, None, None)}


def test_crossover_trades_by_hand(spark):
    # Made-up closes: means of 1 and 2 bars, so a symbol is held while its close rises.
    closes = [5.0, 4.0, 6.0, 7.0, 7.0, 9.0, 8.0, 9.0]
    bars = spark.createDataFrame([("A", f"2021-01-0{i + 1}", c) for i, c in enumerate(closes)], "symbol string, trade_date string, close double")
    # Paid on the day of purchase (not counted), between bars, on the day of sale, and corrected later.
    paid = [("2021-01-03", 9.0, 1), ("2021-01-04", 0.5, 1), ("2021-01-05", 7.0, 1), ("2021-01-05", 0.25, 2), ("2021-01-08", 1.0, 1), ("2021-01-09", 5.0, 1)]
    events = spark.createDataFrame([("A", *p) for p in paid], "symbol string, trade_date string, dividend double, recorded_at int")
    got = [(str(r.bought_on)[-2:], r.buy_close, str(r.sold_on)[-2:], r.sell_close, r.dividends, r.growth)
           for r in ops.crossover_trades(bars, events, short=1, long=2).orderBy("bought_on").collect()]
    assert got == [("03", 6.0, "05", 7.0, 0.75, 7.75 / 6), ("06", 9.0, "07", 8.0, 0.0, 8 / 9), ("08", 9.0, "08", 9.0, 0.0, 1.0)]
