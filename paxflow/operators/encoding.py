"""Category encoding: distinct labels, learned and fixed codebooks, encode and decode.

A codebook is a table ``(label, code)``; stored codebooks of several columns
share one table ``(column_name, label, code)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paxflow.functions.columns import list_position, strict_position
from paxflow.operators.ids import assign_ids
from paxflow.operators.joins import broadcast_if_small

CODEBOOK_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), True),
        StructField("label", StringType(), True),
        StructField("code", LongType(), True),
    ]
)


def distinct_values(
    df: DataFrame,
    cols: Sequence[str],
    listed: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Every distinct label of each column with its row count, in one scan.

    NULL is a label of its own.  ``listed`` marks labels that belong to a
    column's fixed list.  Columns are stacked with one ``unpivot`` and counted
    with a single partial-then-final aggregation.
    """
    stacked = df.select(*[F.col(c).cast("string") for c in cols]).unpivot(
        [], list(cols), "column_name", "label"
    )
    counts = stacked.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("rows"))
    listed = listed or {}
    flag = F.lit(False)
    for name, labels in listed.items():
        flag = F.when(
            F.col("column_name") == name, F.coalesce(list_position("label", labels).isNotNull(), F.lit(False))
        ).otherwise(flag)
    return counts.withColumn("listed", flag)


def fit_codebook(df: DataFrame, column: str, order_col: str) -> DataFrame:
    """Learn codes 0, 1, 2... for the labels of ``column`` in order of first appearance.

    First appearance is the smallest ``order_col`` carrying the label; NULL is
    a label.  The labels' first positions come from one aggregation (partial
    aggregation keeps a hot label cheap), then :func:`assign_ids` numbers them,
    so the result does not depend on file or partition order.
    Returns ``(label, first_row_id, code)``.
    """
    firsts = df.groupBy(F.col(column).alias("label")).agg(F.min(order_col).alias("first_row_id"))
    return assign_ids(firsts, ["first_row_id"], id_col="code", start=0).select(
        "label", "first_row_id", "code"
    )


def extend_codebook(book: DataFrame, df: DataFrame, column: str, order_col: str) -> DataFrame:
    """Add labels of ``df`` missing from ``book`` after its largest code, by first appearance.

    Existing codes never change.  Returns the whole extended book
    ``(label, first_row_id, code)``.
    """
    top = book.agg(F.max("code").alias("m")).collect()[0]["m"]
    start = 0 if top is None else int(top) + 1
    firsts = df.groupBy(F.col(column).alias("label")).agg(F.min(order_col).alias("first_row_id"))
    fresh = firsts.join(book.select("label"), firsts["label"].eqNullSafe(book["label"]), "left_anti")
    added = assign_ids(fresh, ["first_row_id"], id_col="code", start=start)
    return book.select("label", "first_row_id", "code").unionByName(
        added.select("label", "first_row_id", "code")
    )


def encode_learned(df: DataFrame, column: str, book: DataFrame, out_col: str | None = None) -> DataFrame:
    """Replace ``column`` by its code from ``book``; a label the book lacks gets NULL and the row stays.

    Labels match exactly, NULL matching the book's NULL entry.  The book is
    broadcast when its size is within bounds, otherwise joined by shuffle.
    """
    out_col = out_col or column
    lookup = broadcast_if_small(book.select(F.col("label").alias("_label"), F.col("code").alias("_code")))
    joined = df.join(lookup, df[column].eqNullSafe(lookup["_label"]), "left")
    return joined.withColumn(out_col, F.col("_code")).drop("_label", "_code")


def encode_fixed(df: DataFrame, column: str, labels: Sequence[str], strict: bool = True) -> DataFrame:
    """Replace ``column`` by the label's zero-based position in ``labels``.

    With ``strict`` a label outside the list (or NULL) fails the job with an
    error naming the column and label; otherwise it becomes NULL.
    """
    code = strict_position(column, labels, column) if strict else list_position(column, labels)
    return df.withColumn(column, code)


def decode_fixed(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Turn fixed codes back into labels (a code outside the list gives NULL)."""
    arr = F.array(*[F.lit(x) for x in labels])
    c = F.col(column)
    return df.withColumn(
        column, F.when((c >= 0) & (c < len(labels)), F.element_at(arr, (c + 1).cast("int")))
    )


def decode(df: DataFrame, column: str, book: DataFrame, out_col: str | None = None) -> DataFrame:
    """Turn codes back into labels with a ``(label, code)`` book; a missing code gives NULL."""
    out_col = out_col or column
    lookup = broadcast_if_small(book.select(F.col("label").alias("_label"), F.col("code").alias("_code")))
    joined = df.join(lookup, df[column] == lookup["_code"], "left")
    return joined.withColumn(out_col, F.col("_label")).drop("_label", "_code")


def fixed_codebook(spark: SparkSession, column_name: str, labels: Sequence[str]) -> DataFrame:
    """A fixed list as codebook rows ``(column_name, label, code)``."""
    return fixed_codebooks(spark, {column_name: labels})


def fixed_codebooks(spark: SparkSession, lists: Mapping[str, Sequence[str]]) -> DataFrame:
    """Several fixed lists as one small codebook table ``(column_name, label, code)``."""
    rows = [(name, label, i) for name, labels in lists.items() for i, label in enumerate(labels)]
    return spark.createDataFrame(rows, CODEBOOK_SCHEMA).coalesce(1)
