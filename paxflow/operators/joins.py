"""Join helpers that broadcast only what has a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

# Bytes a lookup table may hold and still be shipped to every executor.
BROADCAST_MAX_BYTES = 32 * 1024 * 1024


def _width(value: Column, kind: DataType) -> Column:
    """About how many bytes one value takes."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(value.alias("v")))), F.lit(0))
    return F.lit(8)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its rows take at most ``max_bytes``, else leave the join to Spark.

    One aggregate over the table adds up the widths of its rows.  Use it on
    lookup tables that were already materialised (codebooks, checkpointed
    aggregates), so the check does not recompute them; beyond the bound Spark
    plans a shuffle join, with adaptive execution splitting skewed keys.
    """
    row = F.lit(16)
    for field in df.schema.fields:
        row = row + _width(F.col(f"`{field.name}`"), field.dataType)
    size = df.agg(F.sum(row.cast("bigint"))).collect()[0][0] or 0
    return F.broadcast(df) if size <= max_bytes else df
