"""Market jobs against their SQL statements, on the test tables and on the odd tables."""

from __future__ import annotations

import pytest

from tidepool.plans import market_reports as mr
from tests.conftest import duck_rows, odd_dir, same_rows, tables_dir

CASES = [
    (mr.yearly_stock_summary, mr.YEARLY_STOCK_SUMMARY_SQL),
    (mr.lifetime_stock_summary, mr.LIFETIME_STOCK_SUMMARY_SQL),
    (mr.dividend_day_prices, mr.DIVIDEND_DAY_PRICES_SQL),
    (mr.prices_on_dividend_days, mr.PRICES_ON_DIVIDEND_DAYS_SQL),
    (mr.prices_with_dividends, mr.PRICES_WITH_DIVIDENDS_SQL),
    (mr.max_close_per_symbol, mr.MAX_CLOSE_PER_SYMBOL_SQL),
    (mr.moving_average_50, mr.MOVING_AVERAGE_50_SQL),
    (mr.dividend_changes, mr.DIVIDEND_CHANGES_SQL),
    (mr.dividend_changes_exact, mr.DIVIDEND_CHANGES_EXACT_SQL),
    (mr.on_balance_volume, mr.ON_BALANCE_VOLUME_SQL),
    (mr.peak_close_window, mr.PEAK_CLOSE_WINDOW_SQL),
    (mr.money_flow, mr.MONEY_FLOW_SQL),
    (mr.monthly_price_bars, mr.MONTHLY_PRICE_BARS_SQL),
    (mr.dividend_yields, mr.DIVIDEND_YIELDS_SQL),
    (mr.crossover_backtest, mr.CROSSOVER_BACKTEST_SQL),
]


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    same_rows(job(spark, folder).collect(), duck_rows(sql, folder))
