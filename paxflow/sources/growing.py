"""Stored tables that grow by appending: each append adds files and leaves all earlier ones as they are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paxflow.operators.ids import assign_ids
from paxflow.session import stored
from paxflow.streaming.sinks import BatchCommitLog

TABLE = "rows"


class GrowingTable:
    """A table under ``root`` made of committed appends, for one writer at a time.

    An append becomes visible as a whole with its commit marker, so a reader never
    sees part of it and one that was interrupted leaves no trace.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.log = BatchCommitLog(spark, root)
        self.schema = schema

    def rows(self) -> DataFrame:
        return self.log.read_all(TABLE, self.schema)

    def append(self, new: DataFrame) -> None:
        done = self.log.committed()
        self.log.commit(max(done, default=-1) + 1, {TABLE: new.select(*self.schema.fieldNames())})

    def append_numbered(self, new: DataFrame, id_col: str, order_by: Sequence[str | Column]) -> None:
        """Append rows whose ``id_col`` continues after the largest stored one, in ``order_by`` order.

        The largest id comes from a scan of that column alone.  Ids of stored rows
        never change, and no id is given twice.
        """
        top = self.rows().agg(F.max(id_col)).first()[0] or 0
        # Numbering reads its input twice; stored, each row is computed once.
        self.append(assign_ids(stored(new), order_by, id_col=id_col, start=int(top) + 1))
