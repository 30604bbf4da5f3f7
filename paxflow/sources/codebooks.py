"""Codebook storage: all columns' codebooks in one Parquet table, restored by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.operators.encoding import CODEBOOK_SCHEMA


def save_codebooks(books: DataFrame, path: str) -> None:
    """Write ``(column_name, label, code)`` rows, partitioned by column so a restore reads one folder."""
    books.select("column_name", "label", "code").write.partitionBy("column_name").parquet(path)


def load_codebooks(spark: SparkSession, path: str) -> DataFrame:
    """All stored codebooks as ``(column_name, label, code)``."""
    return spark.read.schema(CODEBOOK_SCHEMA).parquet(path).select("column_name", "label", "code")


def load_codebook(spark: SparkSession, path: str, column_name: str) -> DataFrame:
    """One column's codebook ``(label, code)``, selected by name (partition pruning), not by position."""
    books = load_codebooks(spark, path)
    return books.where(F.col("column_name") == F.lit(column_name)).select("label", "code")
