"""Settings sized to the input."""

from __future__ import annotations

from civicflow.session import scaled_conf


def test_small_input_keeps_few_partitions():
    conf = scaled_conf(50 * 1024 * 1024, total_cores=8)
    assert conf["spark.sql.shuffle.partitions"] == "16"
    assert conf["spark.sql.files.maxPartitionBytes"] == "64m"


def test_large_input_scales_partitions_and_caps_splits():
    conf = scaled_conf(100 * 1024**4, total_cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 160000
    assert conf["spark.sql.files.maxPartitionBytes"] == "512m"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
