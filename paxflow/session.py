"""Where jobs keep intermediate and output tables.

Everything a job writes goes under the session's checkpoint folder, which on a
cluster is a shared file system path set with ``spark.checkpoint.dir``.  A job
never writes to a machine-local folder unless Spark runs in local mode and no
checkpoint folder was configured (tests, notebooks).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring one only when it is unset."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext handle (Spark Connect) read the setting only.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="paxflow-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a reliable checkpoint in the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written_out(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh folder and read back.

    Unlike a checkpoint this also drops what the planner knows about the columns,
    which would pile up in a table that is made anew from itself many times.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SCAN_BYTES = "spark.sql.files.maxPartitionBytes"


@contextmanager
def small_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """What runs inside reads files in pieces of 32 MB, unless the session sets a size of its own.

    For jobs that shuffle whole rows of wide, well-compressed tables: a task keeps the
    rows it shuffles in memory, many times what they take in the file, and spills the rest.
    """
    if spark.conf.get(SCAN_BYTES, None) is not None:
        yield
        return
    spark.conf.set(SCAN_BYTES, "32m")
    try:
        yield
    finally:
        spark.conf.unset(SCAN_BYTES)
