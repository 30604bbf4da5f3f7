"""Column expressions and table helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.session import run_dir

# White space that separates words and is stripped from lines: space, tab, line feed,
# vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The maximal runs of characters that are not white space; NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE_CLASS}+"), "")


def running_starts(lengths: Column) -> Column:
    """For an array of lengths, where each piece starts when the pieces lie end to end.

    Sums over blocks of 64 keep the work near linear for long arrays.
    """
    add = lambda a, b: a + b
    zero = F.lit(0).cast("bigint")
    return let(
        lengths.cast("array<bigint>"),
        lambda ls: let(
            F.transform(
                F.sequence(F.lit(0), F.floor(F.size(ls) / 64).cast("int")),
                lambda b: F.aggregate(F.slice(ls, b * 64 + 1, F.lit(64)), zero, add),
            ),
            lambda blocks: F.transform(
                ls,
                lambda _, i: F.aggregate(F.slice(blocks, F.lit(1), F.floor(i / 64).cast("int")), zero, add)
                + F.aggregate(F.slice(ls, F.floor(i / 64).cast("int") * 64 + 1, i % 64), zero, add),
            ),
        ),
    )


def read_texts(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``<base_dir>/<name>.parquet``, a file or a folder of files."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, then read back.

    Later jobs read only the columns they need, and a lost executor loses nothing.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
