"""Jobs write under the session's configured checkpoint folder, one fresh folder per run."""

import pytest

from paxflow.session import SCAN_BYTES, checkpoint_root, run_dir, small_scan_tasks


def test_run_folders_are_fresh_and_under_the_configured_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    root = checkpoint_root(spark)
    assert configured.rstrip("/").split("/")[-1] in root
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_small_scan_tasks_end_with_the_block_and_keep_a_set_size(spark):
    before = spark.conf.get(SCAN_BYTES)
    with pytest.raises(ValueError), small_scan_tasks(spark):
        assert spark.conf.get(SCAN_BYTES) == "32m"
        raise ValueError
    assert spark.conf.get(SCAN_BYTES) == before
    spark.conf.set(SCAN_BYTES, "5m")
    try:
        with small_scan_tasks(spark):
            assert spark.conf.get(SCAN_BYTES) == "5m"
        assert spark.conf.get(SCAN_BYTES) == "5m"
    finally:
        spark.conf.unset(SCAN_BYTES)
