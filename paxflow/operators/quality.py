"""Data-quality aggregates: mismatch counts, null counts and type reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from paxflow.functions.columns import differs

INTEGER_TYPES = (ByteType, ShortType, IntegerType, LongType)


def mismatch_counts(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """For each column pair: rows, rows where the two differ (NULL counts as differing), and the rate.

    All pairs are counted in one aggregation over one scan.
    Returns ``(column_a, column_b, rows, differing, rate)``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (a, b) in enumerate(pairs):
        aggs.append(F.count_if(differs(a, b)).alias(f"_d{i}"))
    totals = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.col("_rows").alias("rows"),
            F.col(f"_d{i}").alias("differing"),
            F.try_divide(F.col(f"_d{i}"), F.col("_rows")).cast("double").alias("rate"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return totals.select(F.inline(F.array(*entries)))


def null_counts(df: DataFrame, stage: str | None = None) -> DataFrame:
    """NULL count of every column, in one aggregation.

    An empty string is not NULL.  Floating-point NaN counts as missing.
    Returns ``(stage, column_name, rows, nulls)``, or without ``stage`` when it is None.
    """
    numeric_float = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        missing = F.col(c).isNull()
        if c in numeric_float:
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).alias(f"_n{i}"))
    totals = df.agg(*aggs)
    fields = [] if stage is None else [F.lit(stage).alias("stage")]
    entries = [
        F.struct(*fields, F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"))
        for i, c in enumerate(df.columns)
    ]
    return totals.select(F.inline(F.array(*entries)))


REPORT_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
        StructField("is_integer", BooleanType(), False),
    ]
)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Each column's Spark type name and whether it is an integer type (no data is read)."""
    rows = [
        (f.name, f.dataType.simpleString(), isinstance(f.dataType, INTEGER_TYPES))
        for f in df.schema.fields
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def assert_integer_and_complete(df: DataFrame) -> None:
    """Fail unless every column is an integer type and holds no NULL (one aggregation)."""
    wrong = [f.name for f in df.schema.fields if not isinstance(f.dataType, INTEGER_TYPES)]
    if wrong:
        raise ValueError(f"columns are not integer: {', '.join(wrong)}")
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).collect()[0]
    holes = [c for c in df.columns if counts[c]]
    if holes:
        raise ValueError(f"columns hold NULL values: {', '.join(holes)}")
