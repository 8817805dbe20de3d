"""Tabular jobs against SQL statements and hand-worked cases."""

from __future__ import annotations

import pytest

from tidepool.operators import tabular as ops
from tidepool.plans import tabular_reports as tb
from tests.conftest import duck_rows, odd_dir, same_rows, tables_dir

CASES = [
    (tb.visits_to_needle, tb.VISITS_TO_NEEDLE_SQL),
    (tb.visitor_counts, tb.VISITOR_COUNTS_SQL),
    (tb.state_mean_measure, tb.STATE_MEAN_MEASURE_SQL),
    (tb.state_mean_sharded, tb.STATE_MEAN_SHARDED_SQL),
    (tb.population_totals_ordered, tb.POPULATION_TOTALS_ORDERED_SQL),
    (tb.state_cogroup, tb.STATE_COGROUP_SQL),
    (tb.department_payroll, tb.DEPARTMENT_PAYROLL_SQL),
    (tb.export_salary_rows, tb.EXPORT_SALARY_ROWS_SQL),
    (tb.state_name_counts, tb.STATE_NAME_COUNTS_SQL),
    (tb.state_name_chunks, tb.STATE_NAME_CHUNKS_SQL),
    (tb.visitor_report, tb.VISITOR_REPORT_SQL),
]


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    same_rows(job(spark, folder).collect(), duck_rows(sql, folder))


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_top_visitors_in_order(spark, folder):
    got = [tuple(r) for r in tb.top_visitors(spark, folder).collect()]
    assert got == [tuple(r) for r in duck_rows(tb.TOP_VISITORS_SQL, folder)]


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_population_totals_in_key_order(spark, folder):
    got = [tuple(r) for r in tb.population_totals_ordered(spark, folder).collect()]
    assert got == [tuple(r) for r in duck_rows(tb.POPULATION_TOTALS_ORDERED_SQL, folder)]


def test_numbering_across_many_ranges(spark):
    folder = tables_dir("sf0.01")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = tb.export_salary_rows(spark, folder).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    same_rows(got, duck_rows(tb.EXPORT_SALARY_ROWS_SQL, folder))


def test_state_mean_is_not_a_mean_of_means(spark):
    # Made-up county lines: one state in two partitions.
    rows = [f"C{i}, SC,1,2,3,4,5,6,7,{v},9,10" for i, v in enumerate([40000, 41000, 41500, 38100])]
    lines = spark.createDataFrame([(r,) for r in rows], "line string").repartition(2)
    got = ops.group_mean(ops.county_measures(lines)).collect()
    assert [(r.state, r.mean) for r in got] == [("SC", 40150.0)]


def test_visits_needle_rules(spark):
    # Made-up visit lines: 20 fields ending in VPOTUS, 20 ending in potus, 19 fields.
    base = ",".join(["f"] * 19)
    lines = spark.createDataFrame([(base + ",VPOTUS",), (base + ",potus",), (",".join(["f"] * 19),)], "line string")
    got = ops.lines_with_field_containing(lines, "POTUS").collect()
    assert [r.line for r in got] == [base + ",VPOTUS"]


def test_cogroup_keeps_one_sided_keys(spark):
    names = spark.createDataFrame([("1", "Ann"), ("2", "Bo")], "state string, name string")
    states = spark.createDataFrame([("1", "TX"), ("1", "UT"), ("3", "VT")], "state string, name string")
    got = {r.state: r.names for r in ops.cogroup_values(names, states).collect()}
    assert got == {"1": ["Ann", "TX", "UT"], "2": ["Bo"], "3": ["VT"]}


def test_chunks_in_order_give_the_whole_list(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        chunks = tb.state_name_chunks(spark, odd_dir(), size=7).orderBy("state", "chunk").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    whole = {r.state: r.names for r in tb.state_cogroup(spark, odd_dir()).collect()}
    found = {state: [] for state in whole}
    for r in chunks:
        assert r.chunk == len(found[r.state]) / 7 and 0 < len(r.names) <= 7
        found[r.state] += r.names
    assert found == whole
