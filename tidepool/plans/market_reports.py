"""Market jobs over a folder of tables (``quotes``, ``dividend_events``).

Every function takes ``(spark, tables)`` where ``tables`` is a folder holding
``<name>.parquet`` tables, and returns a lazy DataFrame. The ``*_SQL`` constants state
the same results in plain SQL over views named after the tables; the tests compare
both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.market import register_functions
from tidepool.operators import market as ops
from tidepool.sources.market import daily_bars
from tidepool.sources.tables import read_table

MOVING_AVERAGE_ROWS = 50
PEAK_WINDOW_ROWS = 4
MONEY_FLOW_LIMIT = 10000
DIVIDEND_EPS = 1e-6


def _quotes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "quotes")


def _bars(spark: SparkSession, tables: str) -> DataFrame:
    return daily_bars(_quotes(spark, tables))


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "dividend_events")


def yearly_stock_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol and year: highest high, lowest low and largest dividend on its bar dates."""
    return ops.yearly_stock_summary(_quotes(spark, tables), _events(spark, tables))


YEARLY_STOCK_SUMMARY_SQL = """
WITH div AS (SELECT symbol, trade_date, arg_max(dividend, recorded_at) AS dividend
             FROM dividend_events GROUP BY symbol, trade_date)
SELECT q.symbol, CAST(year(CAST(q.trade_date AS DATE)) AS INTEGER) AS year,
       max(q.high) AS max_high, min(q.low) AS min_low, coalesce(max(d.dividend), 0.0) AS max_dividend
FROM quotes q LEFT JOIN div d ON q.symbol = d.symbol AND q.trade_date = d.trade_date
GROUP BY q.symbol, year(CAST(q.trade_date AS DATE))
"""


def lifetime_stock_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol: highest high, lowest low and largest dividend over its whole history."""
    return ops.lifetime_stock_summary(_quotes(spark, tables), _events(spark, tables))


LIFETIME_STOCK_SUMMARY_SQL = """
WITH div AS (SELECT symbol, trade_date, arg_max(dividend, recorded_at) AS dividend
             FROM dividend_events GROUP BY symbol, trade_date)
SELECT q.symbol, max(q.high) AS max_high, min(q.low) AS min_low, coalesce(max(d.dividend), 0.0) AS max_dividend
FROM quotes q LEFT JOIN div d ON q.symbol = d.symbol AND q.trade_date = d.trade_date
GROUP BY q.symbol
"""


def dividend_day_prices(spark: SparkSession, tables: str, symbol: str | None = None) -> DataFrame:
    """Closing prices on dividend days, with the dividend (latest record per day)."""
    return ops.dividend_day_prices(_bars(spark, tables), _events(spark, tables), symbol)


DIVIDEND_DAY_PRICES_SQL = """
WITH div AS (SELECT symbol, trade_date, arg_max(dividend, recorded_at) AS dividend
             FROM dividend_events GROUP BY symbol, trade_date),
bars AS (SELECT DISTINCT symbol, trade_date, close FROM quotes)
SELECT b.symbol, CAST(b.trade_date AS DATE) AS trade_date, d.dividend, b.close
FROM bars b JOIN div d ON b.symbol = d.symbol AND b.trade_date = d.trade_date
"""


def prices_on_dividend_days(spark: SparkSession, tables: str, symbol: str | None = None) -> DataFrame:
    """Bars whose symbol and date appear among the dividend events (semi join)."""
    return ops.prices_on_dividend_days(_bars(spark, tables), _events(spark, tables), symbol)


PRICES_ON_DIVIDEND_DAYS_SQL = """
SELECT DISTINCT q.symbol, CAST(q.trade_date AS DATE) AS trade_date, q.close
FROM quotes q
WHERE EXISTS (SELECT 1 FROM dividend_events d WHERE d.symbol = q.symbol AND d.trade_date = q.trade_date)
"""


def prices_with_dividends(spark: SparkSession, tables: str) -> DataFrame:
    """Every bar with the dividend paid that day, if any."""
    return ops.prices_with_dividends(_bars(spark, tables), _events(spark, tables))


PRICES_WITH_DIVIDENDS_SQL = """
WITH div AS (SELECT symbol, trade_date, arg_max(dividend, recorded_at) AS dividend
             FROM dividend_events GROUP BY symbol, trade_date),
bars AS (SELECT DISTINCT symbol, trade_date, open, high, low, close, volume, adj_close FROM quotes)
SELECT b.symbol, CAST(b.trade_date AS DATE) AS trade_date, b.open, b.high, b.low, b.close, b.volume,
       b.adj_close, d.dividend
FROM bars b LEFT JOIN div d ON b.symbol = d.symbol AND b.trade_date = d.trade_date
"""


def max_close_per_symbol(spark: SparkSession, tables: str) -> DataFrame:
    """Highest close of each symbol and the first date it was reached."""
    return ops.max_close(_quotes(spark, tables))


MAX_CLOSE_PER_SYMBOL_SQL = """
SELECT symbol, max(close) AS max_close,
       min(CAST(trade_date AS DATE)) FILTER (WHERE close = top) AS trade_date
FROM (SELECT *, max(close) OVER (PARTITION BY symbol) AS top FROM quotes)
GROUP BY symbol
"""


def moving_average_50(spark: SparkSession, tables: str, n: int = MOVING_AVERAGE_ROWS) -> DataFrame:
    """Trailing 50-bar mean of the close per symbol, full windows only."""
    return ops.moving_average(_bars(spark, tables), n)


MOVING_AVERAGE_50_SQL = """
WITH bars AS (SELECT DISTINCT symbol, trade_date, close FROM quotes),
scored AS (
  SELECT symbol, trade_date,
         CAST(sum(CAST(close AS DECIMAL(28, 8))) OVER w AS DOUBLE) / 50 AS mean,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT symbol, CAST(trade_date AS DATE) AS end_date, mean FROM scored WHERE rn >= 50
"""


def dividend_changes(spark: SparkSession, tables: str, eps: float = DIVIDEND_EPS) -> DataFrame:
    """Per symbol, the change of each dividend from the previous dividend date."""
    return ops.dividend_changes(_events(spark, tables), eps)


DIVIDEND_CHANGES_SQL = """
WITH div AS (SELECT symbol, trade_date, arg_max(dividend, recorded_at) AS dividend
             FROM dividend_events GROUP BY symbol, trade_date),
ch AS (SELECT symbol, trade_date,
              dividend - coalesce(lag(dividend) OVER (PARTITION BY symbol ORDER BY trade_date), 0.0) AS change
       FROM div)
SELECT symbol, CAST(trade_date AS DATE) AS trade_date, change FROM ch WHERE abs(change) > 1e-6
"""


def dividend_changes_exact(spark: SparkSession, tables: str, eps: float = DIVIDEND_EPS) -> DataFrame:
    """Dividend changes against the last reported dividend."""
    return ops.dividend_changes_exact(_events(spark, tables), eps)


DIVIDEND_CHANGES_EXACT_SQL = """
WITH RECURSIVE div AS (
  SELECT symbol, trade_date, arg_max(dividend, recorded_at) AS dividend,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn
  FROM dividend_events GROUP BY symbol, trade_date),
walk(symbol, rn, trade_date, baseline, change, reported) AS (
  SELECT DISTINCT symbol, CAST(0 AS BIGINT), CAST(NULL AS VARCHAR), 0.0::DOUBLE, CAST(NULL AS DOUBLE), false FROM div
  UNION ALL
  SELECT d.symbol, d.rn, d.trade_date,
         CASE WHEN abs(d.dividend - w.baseline) > 1e-6 THEN d.dividend ELSE w.baseline END,
         d.dividend - w.baseline,
         abs(d.dividend - w.baseline) > 1e-6
  FROM walk w JOIN div d ON d.symbol = w.symbol AND d.rn = w.rn + 1)
SELECT symbol, CAST(trade_date AS DATE) AS trade_date, change FROM walk WHERE reported
"""


def on_balance_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Running on-balance volume per symbol over its daily bars."""
    return ops.on_balance_volume(_bars(spark, tables)).select(
        "symbol", F.to_date("trade_date", "yyyy-MM-dd").alias("trade_date"), "obv"
    )


ON_BALANCE_VOLUME_SQL = """
WITH bars AS (SELECT DISTINCT symbol, trade_date, close, volume FROM quotes),
st AS (SELECT symbol, trade_date,
              CAST(sign(close - coalesce(lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), 0.0))
                   AS BIGINT) * volume AS step
       FROM bars)
SELECT symbol, CAST(trade_date AS DATE) AS trade_date,
       CAST(sum(step) OVER (PARTITION BY symbol ORDER BY trade_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS obv
FROM st
"""


def symbol_on_balance_volume(spark: SparkSession, tables: str, symbol: str | None = None) -> DataFrame:
    """On-balance volume of one symbol, in date order.

    Without a symbol the job picks the alphabetically first symbol of the table, so it
    always has something to report.
    """
    quotes = _quotes(spark, tables)
    if symbol is None:
        first = quotes.agg(F.min("symbol")).first()
        symbol = first[0] if first else ""
    bars = daily_bars(quotes.where(F.col("symbol") == symbol))
    obv = ops.on_balance_volume(bars)
    return obv.select(
        F.to_date("trade_date", "yyyy-MM-dd").alias("trade_date"), "close", "volume", "obv"
    ).orderBy("trade_date")


SYMBOL_ON_BALANCE_VOLUME_SQL = """
WITH bars AS (SELECT DISTINCT symbol, trade_date, close, volume FROM quotes
              WHERE symbol = (SELECT min(symbol) FROM quotes)),
st AS (SELECT trade_date, close, volume,
              CAST(sign(close - coalesce(lag(close) OVER (ORDER BY trade_date), 0.0)) AS BIGINT) * volume AS step
       FROM bars)
SELECT CAST(trade_date AS DATE) AS trade_date, close, volume,
       CAST(sum(step) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS obv
FROM st ORDER BY trade_date
"""


def peak_close_window(spark: SparkSession, tables: str, n: int = PEAK_WINDOW_ROWS) -> DataFrame:
    """Per symbol, the bar with the highest close and the bars right after it."""
    return ops.peak_window(_bars(spark, tables), n)


PEAK_CLOSE_WINDOW_SQL = """
WITH bars AS (SELECT DISTINCT symbol, trade_date, close FROM quotes),
r AS (SELECT symbol, trade_date, close,
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn,
             max(close) OVER (PARTITION BY symbol) AS top
      FROM bars),
p AS (SELECT *, coalesce(min(CASE WHEN close = top AND top > 0 THEN rn END) OVER (PARTITION BY symbol), 1) AS peak
      FROM r)
SELECT symbol, CAST(trade_date AS DATE) AS trade_date, close FROM p WHERE rn >= peak AND rn < peak + 4
"""


def money_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Money flow of every bar through the registered SQL function ``moneyflow``."""
    register_functions(spark)
    return spark.sql(
        "SELECT symbol, to_date(trade_date, 'yyyy-MM-dd') AS trade_date, "
        "moneyflow(high, low, close, volume) AS money_flow FROM {bars}",
        bars=_bars(spark, tables),
    )


MONEY_FLOW_SQL = """
SELECT DISTINCT symbol, CAST(trade_date AS DATE) AS trade_date, (high + low + close) / 3 * volume AS money_flow
FROM quotes
"""


def money_flow_limited(spark: SparkSession, tables: str, limit: int = MONEY_FLOW_LIMIT) -> DataFrame:
    """Any ``limit`` money-flow rows, as an ad-hoc SQL report returns them."""
    register_functions(spark)
    return spark.sql(
        "SELECT symbol, to_date(trade_date, 'yyyy-MM-dd') AS trade_date, "
        "moneyflow(high, low, close, volume) AS money_flow FROM {bars} LIMIT {limit}",
        bars=_bars(spark, tables),
        limit=int(limit),
    )


def monthly_price_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly open, high, low, close and volume of every symbol."""
    return ops.monthly_bars(daily_bars(read_table(spark, tables, "quotes")))


MONTHLY_PRICE_BARS_SQL = """
WITH b AS (SELECT DISTINCT * FROM quotes)
SELECT symbol, CAST(date_trunc('month', CAST(trade_date AS DATE)) AS DATE) AS month,
       first(open ORDER BY trade_date) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY trade_date) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM b GROUP BY 1, 2
"""


def dividend_yields(spark: SparkSession, tables: str) -> DataFrame:
    """Each dividend with the last closing price known on its date and its yield."""
    return ops.dividend_yields(daily_bars(read_table(spark, tables, "quotes")), read_table(spark, tables, "dividend_events"))


DIVIDEND_YIELDS_SQL = """
WITH b AS (SELECT DISTINCT symbol, CAST(trade_date AS DATE) AS bar_date, close FROM quotes),
d AS (SELECT symbol, CAST(trade_date AS DATE) AS trade_date, arg_max(dividend, recorded_at) AS dividend
      FROM dividend_events GROUP BY 1, 2)
SELECT d.symbol, d.trade_date, d.dividend, b.bar_date, b.close, d.dividend / nullif(b.close, 0) AS dividend_yield
FROM d ASOF LEFT JOIN b ON d.symbol = b.symbol AND d.trade_date >= b.bar_date
"""


def crossover_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Trades of holding each symbol while its 50-bar mean is above its 200-bar mean, dividends included."""
    return ops.crossover_trades(_bars(spark, tables), _events(spark, tables))


CROSSOVER_BACKTEST_SQL = """
WITH bars AS (SELECT DISTINCT symbol, CAST(trade_date AS DATE) AS d, close FROM quotes),
m AS (SELECT *, row_number() OVER w AS rn, lead(d) OVER w AS next_d, lead(close) OVER w AS next_close,
             sum(CAST(close AS DECIMAL(28, 10))) OVER (w ROWS 49 PRECEDING) * 4 AS short,
             sum(CAST(close AS DECIMAL(28, 10))) OVER (w ROWS 199 PRECEDING) AS long
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY d)),
h AS (SELECT *, rn - row_number() OVER (PARTITION BY symbol ORDER BY d) AS trade FROM m WHERE rn >= 200 AND short > long),
t AS (SELECT symbol, min(d) AS bought_on, arg_min(close, d) AS buy_close, max(coalesce(next_d, d)) AS sold_on,
             arg_max(coalesce(next_close, close), d) AS sell_close FROM h GROUP BY symbol, trade),
div AS (SELECT symbol, CAST(trade_date AS DATE) AS d, CAST(arg_max(dividend, recorded_at) AS DECIMAL(28, 10)) AS dividend
        FROM dividend_events GROUP BY symbol, trade_date)
SELECT t.*, CAST(coalesce(sum(dividend), 0) AS DOUBLE) AS dividends,
       (sell_close + CAST(coalesce(sum(dividend), 0) AS DOUBLE)) / nullif(buy_close, 0) AS growth
FROM t LEFT JOIN div ON div.symbol = t.symbol AND div.d > bought_on AND div.d <= sold_on
GROUP BY t.symbol, bought_on, buy_close, sold_on, sell_close
"""
