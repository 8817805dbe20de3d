"""Keyed targets in buckets: what a merge rewrites, and what an interrupted one leaves."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidepool.sources import snapshots
from tidepool.sources.snapshots import current_buckets, merge_greatest, month_of, read_snapshot

SCHEMA = "day date, k int, v int, x string"


def _merge(spark, target, rows):
    updates = spark.createDataFrame(rows, "day string, k int, v int, x string").withColumn("day", F.to_date("day"))
    return sorted((str(r.day), r.k, r.v, r.x) for r in merge_greatest(spark, target, updates, ["day", "k"], ["v"], month_of(F.col("day"))).collect())


def _files(target):
    return {os.path.join(folder, name) for folder, _, names in os.walk(target) for name in names if name.endswith(".parquet")}


def test_only_touched_months_are_rewritten(spark, tmp_path):
    target = f"{tmp_path}/table"
    assert _merge(spark, target, [("2021-01-04", 1, 1, "a"), ("2021-02-01", 1, 1, "b")]) == [("2021-01-04", 1, 1, "a"), ("2021-02-01", 1, 1, "b")]
    before = _files(target)
    merged = _merge(spark, target, [("2021-02-01", 1, 0, "old"), ("2021-02-01", 2, 5, "c"), (None, 3, 1, "no date")])
    assert merged == [("2021-01-04", 1, 1, "a"), ("2021-02-01", 1, 1, "b"), ("2021-02-01", 2, 5, "c"), ("None", 3, 1, "no date")]
    assert current_buckets(spark, target) == {"2021-01": 1, "2021-02": 2, "none": 2}
    assert before < _files(target)
    assert read_snapshot(spark, target, ["2021-01", "2030-01"]).count() == 1
    assert _merge(spark, target, []) == merged


def test_an_interrupted_merge_leaves_the_old_table(spark, tmp_path, monkeypatch):
    target = f"{tmp_path}/table"
    first = _merge(spark, target, [("2021-01-04", 1, 1, "a")])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(snapshots._Folder, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            _merge(spark, target, [("2021-01-04", 1, 2, "b")])
    assert sorted((str(r.day), r.k, r.v, r.x) for r in read_snapshot(spark, target).collect()) == first
    assert _merge(spark, target, [("2021-01-04", 1, 3, "c")]) == [("2021-01-04", 1, 3, "c")]
    assert current_buckets(spark, target) == {"2021-01": 3}


def test_superseded_versions_of_this_run_go(spark, tmp_path):
    target = f"{tmp_path}/table"
    rows = spark.createDataFrame([("2021-01-04", 1, 1, "a")], "day string, k int, v int, x string")
    for bucket in ("a", "b", "b", "b"):
        last = snapshots.replace_buckets(spark, target, rows, F.lit(bucket))
    assert snapshots.drop_superseded(spark, target, [1, 2, 3, last]) == [1, last]
    assert sorted(name for name in os.listdir(target) if name.startswith("data")) == ["data=1", "data=4"]
    assert read_snapshot(spark, target).count() == 2
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, f"{tmp_path}/nothing")
