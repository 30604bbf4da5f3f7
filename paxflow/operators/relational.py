"""Projections, de-duplication, filters and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns by exact name; an unknown name is an error (Spark would ignore it)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop columns that do not exist: {', '.join(missing)}")
    return df.drop(*cols)


# Rows that one task de-duplicates: their hash table takes some 100 MB with the widest table.
ROWS_PER_TASK = 100_000


def dedupe(
    df: DataFrame, key: Sequence[str], copies_identical: bool = True, shuffle_first: bool = False, most_rows: int | None = None
) -> DataFrame:
    """Keep one row per key.

    When rows with an equal key are identical copies (redelivered records),
    a plain ``distinct`` is the same thing and plans better: a hash aggregation
    that drops copies inside each partition before the shuffle.  With
    ``shuffle_first`` rows are shuffled before it: a compact file can hand one
    task many millions of different rows, too many for one hash table.  The number
    of tasks then follows from the number of rows, so that no table grows with the
    input; ``most_rows`` spares counting them where a bound is known.
    ``dropDuplicates(key)`` instead keeps ``first()`` of every other column,
    which for text columns forces a sort-based aggregation of the whole table.
    With ``copies_identical=False`` an arbitrary row per key is kept.
    """
    if copies_identical:
        if not shuffle_first:
            return df.distinct()
        columns = [F.col(f"`{c}`") for c in df.columns]
        tasks = -(-(df.count() if most_rows is None else most_rows) // ROWS_PER_TASK)
        # Spark merges partitions by their compressed size, but not those of a given number.
        return (df.repartition(tasks, *columns) if tasks > 1 else df.repartition(*columns)).distinct()
    return df.dropDuplicates(list(key))


def filter_equals(df: DataFrame, column: str, value: object, book: DataFrame | None = None) -> DataFrame:
    """Rows whose column equals the value exactly (NULL matches NULL).

    With a ``(label, code)`` codebook, ``value`` is a label and rows holding
    its code are kept: a semi-join against the book's matching row, which is
    at most one row and so is broadcast.  A label missing from the book keeps
    no rows.
    """
    if book is None:
        return df.filter(F.col(column).eqNullSafe(F.lit(value)))
    wanted = book.where(F.col("label").eqNullSafe(F.lit(value))).select(F.col("code").alias("_code"))
    return df.join(F.broadcast(wanted), df[column] == wanted["_code"], "left_semi")


def smallest_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """The records with the ``n`` smallest distinct keys, each key once.

    Copies of a record share its key, so the ``n`` smallest rows may hold fewer
    than ``n`` records.  Rather than de-duplicating the whole table, the cut-off
    key is found with top-k scans (no shuffle).  Each returns at most ``n`` keys
    to the driver, however many copies a record has, and the next goes on after
    the largest key seen.  Only rows at or below the cut-off are then de-duplicated.
    """
    if n <= 0:
        return df.limit(0)
    keys = df.select(key).where(F.col(key).isNotNull())
    distinct: list = []
    while len(distinct) < n:
        later = keys.where(F.col(key) > F.lit(distinct[-1])) if distinct else keys
        top = [r[0] for r in later.orderBy(key).limit(n).collect()]
        distinct += sorted(set(top))
        if len(top) < n:
            break
    if not distinct:
        return df.limit(0)
    cutoff = distinct[min(n, len(distinct)) - 1]
    return dedupe(df.where(F.col(key) <= F.lit(cutoff)), [key])


def preview(df: DataFrame, n: int = 20, key: str = "row_id") -> DataFrame:
    """The first ``n`` records in key order, all columns unchanged."""
    return smallest_keys(df, key, n).orderBy(key)


def cast_strict(df: DataFrame, cols: Sequence[str], dtype: str = "bigint") -> DataFrame:
    """Cast columns to ``dtype``, failing the job on a missing value instead of keeping NULL.

    Spark casts NULL to NULL silently; the check makes a missing value an
    error naming the column.  Floating-point NaN counts as missing.  Values
    that cannot be converted fail under ANSI casting.
    """
    out = df
    for c in cols:
        value = F.col(c)
        missing = value.isNull()
        if df.schema[c].dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(value)
        out = out.withColumn(
            c, F.when(missing, F.raise_error(F.lit(f"column {c}: missing value cannot be cast to {dtype}"))).otherwise(value.cast(dtype))
        )
    return out
