"""Headered CSV input and output that round-trips text exactly.

Spark's CSV defaults differ from the common dialect: it escapes quotes with a
backslash and trims surrounding white space when writing.  These readers and
writers double embedded quotes, keep white space, allow line breaks inside
quoted fields, keep microseconds in timestamps, and tell NULL (an empty
field) from an empty string (``""``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paxflow.sources.records import HeaderMismatch, read_records, survey

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Tokens that mean "missing" in a raw export.
MISSING_TOKENS = ("NA", "N/A")

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write headered CSV.  ``single_file`` writes one part file from one task; use it on small outputs."""
    out = df.coalesce(1) if single_file else df
    out.write.options(**_DIALECT).option("nullValue", "").option("emptyValue", '""').csv(path)


# The CSV parser turns an unquoted empty field into the reader's null token and a quoted
# empty field ("") into an empty string, then nulls anything equal to the null token.
# With the default null token (the empty string) both would become NULL; this token
# keeps them apart and cannot occur in ordinary text.
_NULL_TOKEN = "\u0000null\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headered CSV written in this dialect with an explicit schema (header names must match).

    An empty field is NULL; a quoted empty field ``""`` is an empty string.
    """
    return read_records(spark, path, schema, {**_DIALECT, "mode": "FAILFAST", "nullValue": _NULL_TOKEN, "emptyValue": ""})


def title_header(name: str) -> str:
    """``operating_airline_iata_code`` -> ``Operating Airline Iata Code``."""
    return " ".join(w.capitalize() for w in name.split("_"))


def read_raw_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    missing: Sequence[str] = MISSING_TOKENS,
    surveyed: tuple[bool, list[list[str]], int] | None = None,
) -> DataFrame:
    """Read a raw export whose headers are title-cased words, into ``schema``'s snake_case columns.

    Every field is read as text first; the tokens in ``missing`` and empty
    fields become NULL, other text is kept exactly (spaces and accents
    included), and numeric columns are then cast strictly, so a value that is
    not a number fails the job.  A file whose header differs from the
    expected names is rejected.  ``surveyed`` is what :func:`survey` found at
    ``path``, if that is known already.
    """
    text_schema = StructType([StructField(title_header(f.name), StringType(), True) for f in schema.fields])
    raw = read_records(spark, path, text_schema, {**_DIALECT, "mode": "FAILFAST", "nullValue": "", "emptyValue": ""}, surveyed)
    cols = []
    for f, header in zip(schema.fields, text_schema.fieldNames()):
        c = F.col(f"`{header}`")
        c = F.when(~c.isin(list(missing)), c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_raw_export(df: DataFrame, path: str) -> None:
    """Write a table as a raw export: title-cased headers, default quoting, NULL as an empty field."""
    renamed = df.select(*[F.col(c).alias(title_header(c)) for c in df.columns])
    renamed.write.options(**_DIALECT).option("nullValue", "").option("emptyValue", '""').csv(path)


def ingest_raw_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    out_path: str,
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read a raw export into ``schema``'s columns, store it as Parquet at ``out_path`` and return it.

    Every file's header is judged before anything is stored: unless each has exactly
    the expected one, the ingest fails with :class:`HeaderMismatch`.
    """
    titles = [title_header(f.name) for f in schema.fields]
    surveyed = survey(spark, path)
    _, headers, with_header = surveyed
    files = len(spark.read.text(path).inputFiles())
    if headers != [titles] or with_header != files:
        raise HeaderMismatch(f"expected the header {titles} in each of {files} files; found {headers} in {with_header}")
    read_raw_export(spark, path, schema, missing, surveyed).write.parquet(out_path)
    return spark.read.parquet(out_path)
