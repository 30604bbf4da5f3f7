"""Restartable sinks for ``foreachBatch``: each micro-batch's output is committed once.

Structured Streaming re-runs a micro-batch after a failure with the same
batch id and the same input.  A sink here writes a batch's tables into a
fresh attempt folder and then appends one commit marker row; readers only
see folders named by markers.  A batch that already has a marker is skipped,
so a restart neither loses nor repeats output, even when the failure fell
between writing the data and recording progress.  Nothing is deleted: an
attempt that never committed is simply never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

MARKER_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("attempt", StringType(), False),
    ]
)


class BatchCommitLog:
    """Tables written per micro-batch under ``root``, visible once the batch's marker is committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.markers = f"{self.root}/_commits"

    def committed(self) -> dict[int, str]:
        """batch id -> committed attempt (one small read of the marker table)."""
        try:
            rows = self.spark.read.schema(MARKER_SCHEMA).parquet(self.markers).collect()
        except AnalysisException as missing:
            # No marker was ever written; anything else is damage and must not look like a new table.
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        out: dict[int, str] = {}
        for r in sorted(rows, key=lambda r: r["batch_id"]):
            out.setdefault(int(r["batch_id"]), r["attempt"])
        return out

    def _folder(self, table: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{table}/batch={batch_id:012d}-{attempt}"

    def commit(self, batch_id: int, tables: dict[str, DataFrame | Callable[[str], object]]) -> None:
        """Write ``tables`` for ``batch_id`` and commit them together; no-op if already committed.

        What is no table, such as a model, is given as a function that stores it at a path.
        """
        if batch_id in self.committed():
            return
        attempt = uuid.uuid4().hex[:12]
        for name, table in tables.items():
            store = table.write.parquet if isinstance(table, DataFrame) else table
            store(self._folder(name, batch_id, attempt))
        marker = self.spark.createDataFrame([(int(batch_id), attempt)], MARKER_SCHEMA).coalesce(1)
        marker.write.mode("append").parquet(self.markers)

    def folders(self, table: str, before: int | None = None) -> list[str]:
        done = self.committed()
        return [self._folder(table, b, a) for b, a in sorted(done.items()) if before is None or b < before]

    def read_all(self, table: str, schema: StructType, before: int | None = None) -> DataFrame:
        """Union of a table's committed batches (optionally only batches before ``before``)."""
        paths = self.folders(table, before)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_latest(self, table: str, schema: StructType, before: int | None = None) -> DataFrame:
        """The table as written by the last committed batch (for tables rewritten whole each batch)."""
        paths = self.folders(table, before)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(paths[-1])


def merge_by_key(current: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``changes``, plus all of ``changes``."""
    kept = current.join(changes.select(*key), key, "left_anti")
    return kept.unionByName(changes.select(*current.columns))


def stream_source(base_dir: str, name: str) -> str:
    """A path pattern the file stream source accepts for ``<base_dir>/<name>.parquet``, file or folder."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def run_available(stream_writer, checkpoint: str) -> None:
    """Run a streaming write over everything available now, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
