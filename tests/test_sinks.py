"""The batch commit log: a committed batch is written once; readers see only committed batches."""

from paxflow.session import run_dir
from paxflow.streaming.sinks import BatchCommitLog, merge_by_key

SCHEMA = "k long, v string"


def test_commit_once_and_read_committed_batches_only(spark):
    log = BatchCommitLog(spark, run_dir(spark, "sink_test"))
    assert log.committed() == {} and log.read_all("t", spark.createDataFrame([], SCHEMA).schema).count() == 0
    log.commit(0, {"t": spark.createDataFrame([(1, "a")], SCHEMA)})
    log.commit(0, {"t": spark.createDataFrame([(9, "again")], SCHEMA)})
    # An attempt that never reaches its marker is never read.
    spark.createDataFrame([(7, "lost")], SCHEMA).write.parquet(log._folder("t", 1, "unfinished"))
    log.commit(2, {"t": spark.createDataFrame([(2, "b")], SCHEMA)})
    schema = spark.createDataFrame([], SCHEMA).schema
    assert sorted(tuple(r) for r in log.read_all("t", schema).collect()) == [(1, "a"), (2, "b")]
    assert [tuple(r) for r in log.read_latest("t", schema).collect()] == [(2, "b")]
    assert [tuple(r) for r in log.read_all("t", schema, before=2).collect()] == [(1, "a")]


def test_merge_by_key_replaces_and_inserts(spark):
    current = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    changes = spark.createDataFrame([(2, "B"), (3, "c")], SCHEMA)
    assert sorted(tuple(r) for r in merge_by_key(current, changes, ["k"]).collect()) == [(1, "a"), (2, "B"), (3, "c")]
