"""Very large and very small inputs."""

from __future__ import annotations

import pytest

from tests.conftest import tables_dir
from tidepool.functions.porter import _shape, stem
from tidepool.operators import market, tabular
from tidepool.plans import stream_jobs


def test_sums_keep_tiny_and_huge_values(spark):
    bars = spark.createDataFrame([("A", "2020-01-01", 1e-9), ("A", "2020-01-02", 3e-9), ("B", "2020-01-01", 1e21), ("B", "2020-01-02", 3e21)], "symbol string, trade_date string, close double")
    means = {r.symbol: r["mean"] for r in market.moving_average(bars, 2).collect()}
    assert means == {"A": pytest.approx(2e-9), "B": pytest.approx(2e21)}
    staff = spark.createDataFrame([("x", 1e21), ("x", 1e21), ("y", 1e-9)], "department string, salary double")
    assert {r.department: r.total for r in tabular.payroll(staff).collect()} == {"x": 2e21, "y": 1e-9}


def test_long_run_of_y():
    run = "y" * 300_000
    assert _shape(run) == "cv" * 150_000 and stem(run + "ness") == run
    assert _shape("sky") == "ccv" and _shape("toy") == "cvc"


@pytest.mark.parametrize("job", [stream_jobs.stream_word_count, stream_jobs.running_word_count, stream_jobs.publish_sentences, stream_jobs.archive_sentence_stream])
def test_streams_read_a_folder_of_files(spark, tmp_path, job):
    single = tables_dir("sf0.001")
    spark.read.parquet(f"{single}/sentences.parquet").repartition(3).write.parquet(f"{tmp_path}/sentences.parquet")
    want = sorted(map(tuple, job(spark, single).collect()), key=repr)
    assert sorted(map(tuple, job(spark, str(tmp_path)).collect()), key=repr) == want and want
