"""Session helpers: the shared work folder and settings sized to the input."""

from __future__ import annotations

import os

from metricwatch.session import checkpoint_root, recommended_conf, work_folder


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_folder(spark, "x"), work_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert os.path.isdir(a.replace("file:", "", 1))


def test_recommended_settings_scale_with_the_input():
    small = recommended_conf(10 * 1024 ** 3, 8)
    big = recommended_conf(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == 100_000
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(big["spark.sql.files.maxPartitionBytes"]) == 256 * 1024 ** 2
