"""Scratch locations come from the session's shared checkpoint folder."""

from __future__ import annotations

from tidepool.session import CLUSTER_CONF, scratch_path, shared_dir


def test_scratch_paths_are_fresh_and_shared(spark):
    root = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    first, second = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert first != second and first.startswith(root) and second.startswith(root)


def test_cluster_settings_are_strings():
    assert all(isinstance(v, str) for v in CLUSTER_CONF.values())
