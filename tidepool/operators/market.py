"""Market time-series operators over daily bars and dividend records.

Inputs are DataFrames with ``symbol`` and a ``trade_date`` column holding a
``yyyy-MM-dd`` string (text order equals date order), as returned by
``tidepool.sources.market``. Joins and de-duplication run on the string keys so the
hash partitioning of one step is reused by the next; dates are converted on output.

Windows are partitioned by symbol. After de-duplication a symbol holds at most one bar
(or dividend) per calendar day, so the largest window partition is bounded by the length
of the calendar, not by the size of the data, whatever share of rows one symbol has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.extend import ordered_fold

KEYS = ["symbol", "trade_date"]


def _date(c: str = "trade_date") -> Column:
    return F.to_date(F.col(c), "yyyy-MM-dd")


def _series() -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def _dividends_by_key(dividend_events: DataFrame) -> DataFrame:
    """Latest dividend per (symbol, trade_date string)."""
    latest = dividend_events.groupBy(*KEYS).agg(F.max_by("dividend", "recorded_at").alias("dividend"))
    return latest


def dividend_day_prices(bars: DataFrame, dividend_events: DataFrame, symbol: str | None = None) -> DataFrame:
    """Bars on the days their symbol paid a dividend, with that (latest) dividend.

    The dividend side is one row per (symbol, day) and is the small side; Spark broadcasts
    it when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive
    execution re-checks at run time) and falls back to a sort-merge join otherwise.
    """
    if symbol is not None:
        bars = bars.where(F.col("symbol") == symbol)
        dividend_events = dividend_events.where(F.col("symbol") == symbol)
    joined = bars.join(_dividends_by_key(dividend_events), KEYS, "inner")
    return joined.select("symbol", _date().alias("trade_date"), "dividend", "close")


def prices_on_dividend_days(bars: DataFrame, dividend_events: DataFrame, symbol: str | None = None) -> DataFrame:
    """Semi join: bars whose (symbol, trade_date) appears among the dividend events.

    Several dividend rows for one day never multiply a bar, and no dividend is output.
    """
    if symbol is not None:
        bars = bars.where(F.col("symbol") == symbol)
        dividend_events = dividend_events.where(F.col("symbol") == symbol)
    kept = bars.join(dividend_events.select(*KEYS).distinct(), KEYS, "left_semi")
    return kept.select("symbol", _date().alias("trade_date"), "close")


def prices_with_dividends(bars: DataFrame, dividend_events: DataFrame) -> DataFrame:
    """Every bar with the dividend paid that day, or null."""
    joined = bars.join(_dividends_by_key(dividend_events), KEYS, "left")
    return joined.select(
        "symbol", _date().alias("trade_date"), "open", "high", "low", "close", "volume", "adj_close", "dividend"
    )


def _bars_with_dividend(bars: DataFrame, dividend_events: DataFrame) -> DataFrame:
    """One row per symbol and date, however often a bar is repeated, with its dividend or null."""
    days = bars.groupBy(*KEYS).agg(F.max("high").alias("high"), F.min("low").alias("low"))
    return days.join(_dividends_by_key(dividend_events), KEYS, "left")


def yearly_stock_summary(bars: DataFrame, dividend_events: DataFrame) -> DataFrame:
    """Per symbol and calendar year: highest high, lowest low, largest dividend (0.0 if none).

    ``bars`` need not be de-duplicated: repeated ones are merged before the join.
    """
    joined = _bars_with_dividend(bars, dividend_events)
    return joined.groupBy("symbol", F.year(_date()).cast("int").alias("year")).agg(
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
        F.coalesce(F.max("dividend"), F.lit(0.0)).alias("max_dividend"),
    )


def lifetime_stock_summary(bars: DataFrame, dividend_events: DataFrame) -> DataFrame:
    """Per symbol over its whole history: highest high, lowest low, largest dividend."""
    joined = _bars_with_dividend(bars, dividend_events)
    return joined.groupBy("symbol").agg(
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
        F.coalesce(F.max("dividend"), F.lit(0.0)).alias("max_dividend"),
    )


def max_close(bars: DataFrame, close: str = "close") -> DataFrame:
    """Highest close per symbol and the earliest date it was reached."""
    return bars.groupBy("symbol").agg(
        F.max(close).alias("max_close"),
        F.min_by("trade_date", F.struct(-F.col(close), F.col("trade_date"))).alias("trade_date"),
    ).select("symbol", "max_close", _date().alias("trade_date"))


def moving_average(bars: DataFrame, n: int = 50, value: str = "close") -> DataFrame:
    """Trailing mean over ``n`` rows (not days); only full windows are output.

    A symbol with ``m`` bars gives ``max(0, m - n + 1)`` rows. Values are added in date
    order, so the result does not depend on how the rows are partitioned.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = _series()
    scored = bars.select(
        "symbol",
        "trade_date",
        F.avg(F.col(value).cast("double")).over(w.rowsBetween(1 - n, 0)).alias("mean"),
        F.row_number().over(w).alias("rn"),
    )
    return scored.where(F.col("rn") >= n).select("symbol", _date().alias("end_date"), "mean")


def on_balance_volume(bars: DataFrame) -> DataFrame:
    """Running on-balance volume per symbol.

    Each bar adds its volume when the close rises, subtracts it when it falls and adds 0
    when flat; the first bar is compared with a close of 0. The running sum is a window
    frame from the first bar to the current one, restarted per symbol.
    """
    w = _series()
    step = F.signum(F.col("close") - F.lag("close", 1, 0.0).over(w)).cast("long") * F.col("volume")
    stepped = bars.select("symbol", "trade_date", "close", "volume", step.alias("step"))
    running = F.sum("step").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return stepped.select("symbol", "trade_date", "close", "volume", running.alias("obv"))


def peak_window(bars: DataFrame, n: int = 4) -> DataFrame:
    """The earliest bar at the symbol's highest positive close and up to ``n-1`` bars after it.

    A size below 1 counts as 1. A symbol without a positive close gives its first ``n``
    bars. This is neither a rolling maximum nor a top-n.
    """
    n = max(int(n), 1)
    w = _series()
    whole = Window.partitionBy("symbol")
    ranked = bars.select("symbol", "trade_date", "close", F.row_number().over(w).alias("rn"))
    top = F.max("close").over(whole)
    flagged = ranked.select(
        "*", F.min(F.when((F.col("close") == top) & (top > 0), F.col("rn"))).over(whole).alias("peak")
    )
    peak = F.coalesce(F.col("peak"), F.lit(1))
    return flagged.where((F.col("rn") >= peak) & (F.col("rn") < peak + n)).select(
        "symbol", _date().alias("trade_date"), "close"
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and number of bars per symbol and calendar month.

    Open and close are those of the first and the last bar, even where they are null.
    """
    return bars.groupBy("symbol", F.trunc(_date(), "month").alias("month")).agg(
        F.min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def dividend_yields(bars: DataFrame, dividend_events: DataFrame) -> DataFrame:
    """Each (latest) dividend with the last close known on its date, and their ratio.

    Bars and dividends form one series per symbol, in which a dividend looks back to the
    nearest bar, so no pairs of dates are formed. Without an earlier bar the close is null.
    """
    bar = F.struct(F.col("trade_date").alias("bar_date"), "close")
    series = bars.select(*KEYS, F.lit(None).cast("double").alias("dividend"), bar.alias("bar")).unionByName(
        _dividends_by_key(dividend_events).withColumn("is_dividend", F.lit(True)), allowMissingColumns=True)
    # Nulls come first, so a bar stands before the dividend of its own day.
    so_far = Window.partitionBy("symbol").orderBy("trade_date", "is_dividend").rowsBetween(Window.unboundedPreceding, 0)
    known = series.withColumn("bar", F.last("bar", ignorenulls=True).over(so_far)).where("is_dividend")
    return known.select(
        "symbol", _date().alias("trade_date"), "dividend", _date("bar.bar_date").alias("bar_date"), "bar.close",
        (F.col("dividend") / F.nullif(F.col("bar.close"), F.lit(0.0))).alias("dividend_yield"),
    )


def crossover_trades(bars: DataFrame, dividend_events: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Trades of holding a symbol while its ``short``-bar mean close is above its ``long``-bar mean.

    A trade starts with the first such bar and ends with the first bar after them, or with the
    symbol's last bar. ``dividends`` adds up what was paid after the first and up to the last day,
    and ``growth`` is what one unit of money became. Closes and dividends count as exact decimals.
    Bars and dividends form one series per symbol, so that no pairs of dates are formed.
    """
    exact = "decimal(22,8)"
    paid = _dividends_by_key(dividend_events).select(*KEYS, F.col("dividend").cast(exact).alias("paid"))
    priced = bars.select(*KEYS, "close", F.col("close").cast(exact).alias("exact"))
    w = _series()
    until = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    series = priced.unionByName(paid, allowMissingColumns=True).withColumn("paid", F.coalesce(F.sum("paid").over(until), F.lit(0)))

    mean = lambda n: F.sum("exact").over(w.rowsBetween(1 - n, 0)) * (short * long // n)
    above = (F.row_number().over(w) >= long) & (mean(short) > mean(long))
    bar = F.struct("trade_date", "close", "paid")
    held = series.where("close is not null").select("symbol", bar.alias("bar"), F.coalesce(F.lead(bar).over(w), bar).alias("next"), above.alias("above"), "trade_date")
    starts = F.col("above") & ~F.lag("above", 1, False).over(w)
    numbered = held.withColumn("starts", starts.cast("int")).withColumn("trade", F.sum("starts").over(w)).where("above")
    trades = numbered.groupBy("symbol", "trade").agg(F.min("bar").alias("bought"), F.max("next").alias("sold"))
    dividends = (F.col("sold.paid") - F.col("bought.paid")).cast("double")
    return trades.select(
        "symbol", _date("bought.trade_date").alias("bought_on"), F.col("bought.close").alias("buy_close"),
        _date("sold.trade_date").alias("sold_on"), F.col("sold.close").alias("sell_close"), dividends.alias("dividends"),
    ).withColumn("growth", (F.col("sell_close") + F.col("dividends")) / F.nullif("buy_close", F.lit(0.0)))


def dividend_changes(dividend_events: DataFrame, eps: float = 1e-6) -> DataFrame:
    """Change of each (latest) dividend from the previous dividend date of its symbol.

    The first date is compared with 0.0; rows whose absolute change is at most ``eps`` are
    dropped.
    """
    latest = _dividends_by_key(dividend_events)
    w = _series()
    change = F.col("dividend") - F.lag("dividend", 1, 0.0).over(w)
    changed = latest.select("symbol", "trade_date", change.alias("change"))
    return changed.where(F.abs("change") > eps).select("symbol", _date().alias("trade_date"), "change")


_CHANGE = "struct<trade_date:string,change:double>"
_SCAN_STATE = f"struct<baseline:double,out:array<{_CHANGE}>>"


def dividend_changes_exact(dividend_events: DataFrame, eps: float = 1e-6) -> DataFrame:
    """Changes against the last *reported* dividend, so small steps accumulate.

    Walking a symbol's dates in order with a baseline starting at 0.0: when
    ``|dividend - baseline| > eps`` the change is output and the baseline moves to the
    dividend; otherwise nothing is output and the baseline stays. The state depends on
    earlier output, which no window frame expresses, so each symbol's dated series (at
    most one entry per calendar day) is folded with the JVM-side ``aggregate`` function.
    """
    latest = _dividends_by_key(dividend_events)
    zero = F.struct(F.lit(0.0).alias("baseline"), F.array().cast(f"array<{_CHANGE}>").alias("out")).cast(_SCAN_STATE)

    def step(acc: Column, x: Column) -> Column:
        delta = x["dividend"] - acc["baseline"]
        reported = F.struct(
            x["dividend"].alias("baseline"),
            F.array_append(acc["out"], F.struct(x["trade_date"].alias("trade_date"), delta.alias("change"))).alias(
                "out"
            ),
        ).cast(_SCAN_STATE)
        return F.when(F.abs(delta) > eps, reported).otherwise(acc)

    folded = ordered_fold(latest, "symbol", ["trade_date"], ["dividend"], zero, step)
    folded = folded.select("symbol", F.explode("result.out").alias("c"))
    return folded.select("symbol", _date("c.trade_date").alias("trade_date"), F.col("c.change").alias("change"))


def routed_changes(changes: DataFrame, shards: int = 3, base: int = 65) -> DataFrame:
    """Add ``route`` ('pos' for rises, 'neg' for cuts) and ``shard`` = (first char code - base) mod shards."""
    return changes.select(
        "*",
        F.when(F.col("change") > 0, F.lit("pos")).when(F.col("change") < 0, F.lit("neg")).alias("route"),
        F.pmod(F.ascii("symbol") - F.lit(base), F.lit(shards)).cast("int").alias("shard"),
    )
