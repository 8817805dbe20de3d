"""Output order of the ordered jobs, and plan properties of the batch jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidepool.operators import tabular
from tidepool.plans import market_reports, tabular_reports, text_reports
from tests.conftest import duck_rows, odd_dir, tables_dir

FOLDERS = [tables_dir("sf0.01"), odd_dir()]


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (text_reports.words_by_frequency, text_reports.WORDS_BY_FREQUENCY_SQL),
    (text_reports.log_word_frequency, text_reports.LOG_WORD_FREQUENCY_SQL),
], ids=["words_by_frequency", "log_word_frequency"])
def test_frequency_order(spark, job, sql, folder):
    assert [tuple(r) for r in job(spark, folder).collect()] == duck_rows(sql, folder)


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
def test_log_search_order(spark, folder):
    rows = text_reports.log_search(spark, folder).collect()
    keys = [(r.day is not None, r.day or "", r.level is not None, r.level or "") for r in rows]
    assert keys == sorted(keys)


def test_sort_within_groups(spark):
    df = spark.createDataFrame([("b", 2), ("a", 3), ("b", 1), ("a", 1)], "k string, d int")
    placed = tabular.sort_within_groups(df, "k", ["d"], partitions=3)
    for part in placed.rdd.glom().collect():
        keys = [(r.k, r.d) for r in part]
        assert keys == sorted(keys)
    assert placed.count() == 4


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BATCH_JOBS = [
    market_reports.yearly_stock_summary, market_reports.lifetime_stock_summary, market_reports.dividend_day_prices,
    market_reports.prices_on_dividend_days, market_reports.prices_with_dividends, market_reports.max_close_per_symbol,
    market_reports.moving_average_50, market_reports.dividend_changes, market_reports.dividend_changes_exact,
    market_reports.on_balance_volume, market_reports.peak_close_window, market_reports.money_flow,
    text_reports.word_count, text_reports.small_files_word_count, text_reports.grep_token_count,
    text_reports.word_count_single_space_split, text_reports.words_by_frequency, text_reports.log_word_frequency,
    text_reports.log_token_grep, text_reports.log_search, text_reports.inverted_index, text_reports.term_document_counts,
    text_reports.document_frequency, tabular_reports.visitor_counts, tabular_reports.state_mean_measure,
    tabular_reports.population_totals_ordered, tabular_reports.state_cogroup, tabular_reports.department_payroll,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_jobs_stay_on_the_jvm(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(market_reports.moving_average_50(spark, tables_dir("sf0.01")))
    assert "ReadSchema: struct<symbol:string,trade_date:string,close:double>" in plan
    payroll = _plan(tabular_reports.department_payroll(spark, tables_dir("sf0.01")))
    assert "ReadSchema: struct<department:string,salary:double>" in payroll
