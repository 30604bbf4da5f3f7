"""Loading CSV files whose schema nobody supplied.

A column's type is the first of bigint, double, timestamp and string that fits all
its values.  Every value is turned into the set of types that fit it, one bit each;
what fits a whole column is the bitwise AND.  Such sets merge in any order, so one
aggregation over all columns, partial before the shuffle, sees every value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paxflow.sources.csv import MISSING_TOKENS
from paxflow.sources.records import HeaderMismatch, read_records, survey

TYPES = ("bigint", "double", "timestamp")

INTEGER = r"\A-?[0-9]+\z"
DECIMAL = r"\A(-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?|NaN|-?Infinity)\z"
ISO_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[-+][0-9]{2}(:?[0-9]{2})?)?\z"
# How every text that one of the patterns above matches begins.
FIRST = r"\A[-.0-9IN]"

FIELDS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "FAILFAST",
}

REPORT = "file_name string, position bigint, column_name string, inferred_type string, records bigint, missing bigint"


def fitting_types(value: Column) -> Column:
    """One bit for each of :data:`TYPES` that can hold a text: 1, 2 and 4; NULL for NULL.

    Each test runs only on what the ones before it leave: most text ends at its first
    character, and every integer is a decimal number too.
    """
    fits = (
        F.when(~value.rlike(FIRST), 0)
        .when(value.rlike(INTEGER) & value.try_cast("bigint").isNotNull(), 1 | 2)
        .when(value.rlike(DECIMAL), 2)
        .when(value.rlike(ISO_TIME) & value.try_cast("timestamp").isNotNull(), 4)
        .otherwise(0)
    )
    return F.when(value.isNotNull(), fits)


def read_unknown(spark: SparkSession, path: str, missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """All fields of headered CSV files as text under their header names; missing ones are NULL.

    A name that is empty or was used before gets its position appended.
    """
    surveyed = survey(spark, path)
    headers = surveyed[1]
    if len(headers) != 1:
        raise HeaderMismatch(f"expected one header in all files of {path}, found {headers}")
    schema = StructType([StructField(name, StringType()) for name in headers[0]])
    fields = read_records(spark, path, schema, FIELDS, surveyed)
    place = [f"c{i}" for i in range(len(headers[0]))]
    used = [name.lower() for name in headers[0]]
    names = [name if name and name.lower() not in used[:i] else f"{name}_{i + 1}" for i, name in enumerate(headers[0])]
    text = fields.toDF(*place)
    return text.select(*[F.when(~F.col(c).isin("", *missing), F.col(c)).alias(name) for c, name in zip(place, names)])


def infer_types(fields: DataFrame) -> list[tuple[str, int, int]]:
    """``(type, records, missing)`` of each column of texts, from all its values."""
    place = [f"c{i}" for i in range(len(fields.columns))]
    found = (
        fields.toDF(*place)
        .agg(F.count("*").alias("n"), *[x for c in place for x in (F.count(c).alias(f"{c}_n"), F.bit_and(fitting_types(F.col(c))).alias(c))])
        .first()
    )
    types = [next((name for i, name in enumerate(TYPES) if (found[c] or 0) >> i & 1), "string") for c in place]
    return [(kind, found["n"], found["n"] - found[f"{c}_n"]) for c, kind in zip(place, types)]


def ingest_unknown(spark: SparkSession, files: Mapping[str, str], out_dir: str) -> DataFrame:
    """Store each of ``files`` (name to path) as a typed Parquet table under ``out_dir`` and report its columns.

    One row per column: ``file_name, position`` (from 1), ``column_name,
    inferred_type, records, missing``.  A field is missing if it is empty, ``NA``
    or ``N/A``.  Text is stored unchanged; a single one makes its column text.
    """
    report = []
    for name, path in files.items():
        fields = read_unknown(spark, path)
        columns = infer_types(fields)
        place = [f"c{i}" for i in range(len(columns))]
        typed = [F.col(c).cast(kind).alias(header) for c, (kind, _, _), header in zip(place, columns, fields.columns)]
        fields.toDF(*place).select(*typed).write.parquet(f"{out_dir}/{name}")
        report += [(name, i, header, *column) for i, (header, column) in enumerate(zip(fields.columns, columns), 1)]
    return spark.createDataFrame(report, REPORT).coalesce(1)
