"""Consecutive ids in a given order, without funnelling rows through one task.

A global ``row_number()`` window moves every row into a single partition.
Instead rows are range-partitioned on the order key and sorted within each
range, each row gets its position inside its range, and each range's offset is
the running total of the sizes of the ranges before it.  Only one row per
range (a few thousand at most) is ever combined in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxflow.session import checkpoint_root


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str = "seq",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... in ``order_by`` order, with no gaps.

    ``order_by`` must be unique per row for the numbering to be reproducible.
    The ranged, sorted rows are checkpointed (a reliable checkpoint in the
    session's checkpoint folder) so that positions and range sizes come from
    the same materialised data, even if an executor is lost later.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_cols(order_by)
    ranged = (
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first")
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")
    )
    # One row per range: its size is bounded by the partition count, so broadcasting is safe.
    numbered = ranged.join(F.broadcast(offsets), "_range").withColumn(
        id_col,
        (F.lit(start) + F.col("_before") + F.col("_pos") - F.col("_first")).cast("bigint"),
    )
    return numbered.drop("_range", "_pos", "_first", "_before")


def append_records(
    existing: DataFrame,
    new: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column],
    assigned_col: str = "assigned_id",
) -> DataFrame:
    """Append new records after the existing ones, continuing the id sequence.

    Existing rows keep ``assigned_col = id_col``; new rows get max(existing id) + 1,
    + 2, ... in ``order_by`` order.  Ids are never reused.
    """
    top = existing.agg(F.max(id_col).alias("m")).collect()[0]["m"] or 0
    kept = existing.withColumn(assigned_col, F.col(id_col).cast("bigint"))
    added = assign_ids(new, order_by, id_col=assigned_col, start=int(top) + 1)
    return kept.unionByName(added)
