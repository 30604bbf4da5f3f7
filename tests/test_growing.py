"""Appending adds files, continues ids and leaves what is stored alone."""

import os

import pytest

from paxflow.session import run_dir
from paxflow.sources.growing import GrowingTable
from paxflow.streaming.sinks import BatchCommitLog


def files(root):
    found = [os.path.join(d, f) for d, _, names in os.walk(root.removeprefix("file:")) for f in names if f.endswith(".parquet")]
    return {f: (os.stat(f).st_mtime_ns, os.stat(f).st_size) for f in found}


def test_appends_touch_no_stored_file(spark):
    root = run_dir(spark, "growing_test")
    schema = spark.createDataFrame([], "name string, id bigint").schema
    table = GrowingTable(spark, root, schema)
    table.append_numbered(spark.createDataFrame([("b",), ("a",)], "name string"), "id", ["name"])
    before = files(root)
    table.append_numbered(spark.createDataFrame([("d",), ("c",), ("a",)], "name string"), "id", ["name"])
    table.append_numbered(spark.createDataFrame([], "name string"), "id", ["name"])
    assert before.items() <= files(root).items() and len(files(root)) > len(before)
    assert sorted(map(tuple, table.rows().collect())) == [("a", 1), ("a", 3), ("b", 2), ("c", 4), ("d", 5)]


def test_damaged_markers_are_not_taken_for_an_empty_table(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        BatchCommitLog(spark, str(tmp_path)).committed()
