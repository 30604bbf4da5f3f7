"""Headered CSV files read by many tasks each, whether or not quoted fields hold line breaks.

A line break inside quotes does not end a record, so a task that starts in the
middle of a file cannot tell where records begin.  It can once it knows whether
it starts inside quotes, and that follows from the number of quote characters
before it.  Files are therefore read as lines twice: first each block's quote
characters are counted and added up along the file, then every task joins its own
lines into records.  Only a record that crosses from one block to the next is put
together from its parts afterwards.

Fields that hold quotes must be quoted and their quotes doubled.  Records end
with a line feed, with or without a carriage return.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from paxflow.operators.joins import broadcast_if_small
from paxflow.session import stored


class HeaderMismatch(ValueError):
    """A file whose header row is missing or differs from the expected names."""


PARTS = "value string, file string, block bigint, part int, first boolean"
# Parts of a file that a task can name: a whole record, or the end or start of one that crosses blocks.
WHOLE, END, START = 0, 1, 2


def _quotes(line: str) -> F.Column:
    return F.length(line) - F.length(F.replace(F.col(line), F.lit('"')))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file, the block of the file that it begins in, and its number of quotes."""
    return (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
        .withColumn("quotes", _quotes("value"))
    )


def survey(spark: SparkSession, path: str) -> tuple[bool, list[list[str]], int]:
    """Whether quoted fields hold line breaks, the different header lines (20 at most), and the number of files with one.

    Reads all lines once, so hand the result on to :func:`read_records` rather than have it made again.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")).alias("place"),
    )
    # Text kept by an aggregation has Spark sort all lines by file first, unless a collected set is kept beside it.
    odd = F.collect_set(_quotes("value") % 2 == 1)
    files = stored(lines.groupBy("file").agg(F.array_contains(odd, True).alias("breaks"), F.min_by("value", "place").alias("header")))
    breaks, count = files.agg(F.coalesce(F.bool_or("breaks"), F.lit(False)), F.count("*")).first()
    headers = [next(csv.reader([row.header]), []) for row in files.select("header").distinct().limit(20).collect()]
    return breaks, headers, count


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins lines into records.  Rows come in file order, one block after the other."""
    place, open_lines, inside, seen, first = None, [], False, False, False

    def out(values: list[str], parts: list[int], firsts: list[bool], at: tuple) -> pa.RecordBatch:
        n = len(values)
        return pa.RecordBatch.from_arrays(
            [pa.array(values, pa.string()), pa.array([at[0]] * n, pa.string()), pa.array([at[1]] * n, pa.int64()), pa.array(parts, pa.int32()), pa.array(firsts, pa.bool_())],
            names=["value", "file", "block", "part", "first"],
        )

    for batch in batches:
        files, blocks = batch.column("file").to_pylist(), batch.column("block").to_numpy()
        quotes, starts_inside = batch.column("quotes").to_numpy(), batch.column("inside").to_pylist()
        lines = batch.column("value").to_pylist()
        edges = [0, *(i for i in range(1, len(lines)) if blocks[i] != blocks[i - 1] or files[i] != files[i - 1]), len(lines)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            if place != (files[a], int(blocks[a])):
                if open_lines:
                    yield out(["\n".join(open_lines)], [START if seen else END], [first], place)
                place, open_lines, inside, seen = (files[a], int(blocks[a])), [], starts_inside[a], not starts_inside[a]
                first = place[1] == 0
            open_after = (inside + np.cumsum(quotes[a:b])) % 2 == 1
            values, parts, firsts, begin = [], [], [], a
            for end in (np.flatnonzero(~open_after) + a).tolist():
                values.append("\n".join([*open_lines, *lines[begin : end + 1]]))
                parts.append(WHOLE if seen else END)
                firsts.append(first)
                open_lines, begin, seen, first = [], end + 1, True, False
            open_lines += lines[begin:b]
            inside = bool(open_after[-1])
            if values:
                yield out(values, parts, firsts, place)
    if open_lines:
        yield out(["\n".join(open_lines)], [START if seen else END], [first], place)


def _records(spark: SparkSession, path: str) -> DataFrame:
    """``value``: every record of the files at ``path`` but their headers, as written."""
    lines = _lines(spark, path)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"))
    inside = stored(blocks.select("file", "block", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside")))
    parts = lines.join(broadcast_if_small(inside), ["file", "block"]).select("value", "file", "block", "quotes", "inside").mapInArrow(_join_lines, PARTS)
    # A block gives at most two parts of records that cross its edges.
    along = Window.partitionBy("file").orderBy("block", "part")
    crossing = (
        parts.where(F.col("part") != WHOLE)
        .withColumn("record", F.sum((F.col("part") == START).cast("int")).over(along))
        .groupBy("file", "record")
        .agg(F.array_sort(F.collect_list(F.struct("block", "part", "value"))).alias("p"), F.max("first").alias("first"))
        .where(~F.col("first"))
        .select(F.array_join("p.value", "\n").alias("value"))
    )
    return parts.where((F.col("part") == WHOLE) & ~F.col("first")).select("value").unionByName(crossing)


def read_records(
    spark: SparkSession, path: str, schema: StructType, options: Mapping[str, str], surveyed: tuple[bool, list[list[str]], int] | None = None
) -> DataFrame:
    """The records of the headered CSV files at ``path`` in ``schema``, parsed with Spark's CSV ``options``.

    Every file's header must name the schema's columns, in its first line and with
    any case.  Each file is read by as many tasks as it has blocks.  ``surveyed`` is
    what :func:`survey` found at ``path``; without it the files are surveyed here.
    """
    breaks, headers, _ = surveyed or survey(spark, path)
    wanted = [name.lower() for name in schema.fieldNames()]
    for header in headers:
        if [name.lower() for name in header] != wanted:
            raise HeaderMismatch(f"expected the columns {schema.fieldNames()}, found {header}")
    # Any header text may be a column's name here, so fields are parsed under plain names.
    plain = StructType([StructField(f"c{i}", field.dataType) for i, field in enumerate(schema.fields)])
    if not breaks:
        return spark.read.options(**options).option("header", "true").schema(plain).csv(path).toDF(*schema.fieldNames())
    value = F.regexp_replace("value", "\r\\z", "")
    parsed = F.from_csv(value, ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in plain), {**options, "multiLine": "true"})
    return _records(spark, path).where(value != "").select(parsed.alias("r")).select("r.*").toDF(*schema.fieldNames())
