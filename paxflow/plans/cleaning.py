"""The traffic cleaning job: raw traffic records to an all-integer clean table.

Cleaning keeps one row per ``row_id`` (redelivered copies are identical),
checks the six fixed-vocabulary columns and ``passenger_count``, sets invalid
records aside in a quarantine table with the first failing column, learns
integer codes for airline labels in order of first appearance, replaces every
label by its code, drops the six redundant columns, and checks that what is
left is integer and complete.  Audits of the dropped column pairs and the
codebooks are written beside the clean table.

Plan shape: the raw table is de-duplicated once (a shuffle on ``row_id``, a
key with no hot values) and written; audits, quarantine and the clean table
are then narrow scans of that table, the airline codebook comes from a partial
aggregation, and the encoding is a broadcast join against the codebook, whose
size is checked first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.functions.columns import list_position
from paxflow.functions.labels import FIXED_LABELS
from paxflow.operators.encoding import (
    decode,
    decode_fixed,
    encode_learned,
    fit_codebook,
    fixed_codebooks,
)
from paxflow.operators.quality import assert_integer_and_complete, mismatch_counts
from paxflow.operators.relational import dedupe, drop_columns
from paxflow.plans import traffic_sql as sql
from paxflow.session import run_dir, small_scan_tasks
from paxflow.sources.tables import AIR_TRAFFIC, read_table

KEY = "row_id"

REDUNDANT_COLUMNS = (
    "operating_airline_iata_code",
    "published_airline",
    "published_airline_iata_code",
    "activity_type_code",
    "adjusted_activity_type_code",
    "adjusted_passenger_count",
)

CLEAN_COLUMNS = (
    "row_id",
    "activity_period",
    "operating_airline",
    "geo_summary",
    "geo_region",
    "price_category_code",
    "terminal",
    "boarding_area",
    "passenger_count",
    "year",
    "month",
)

CODED_COLUMNS = ("operating_airline", *FIXED_LABELS)

MISMATCH_PAIRS = (
    ("passenger_count", "adjusted_passenger_count"),
    ("operating_airline", "published_airline"),
)


# --- validity ---------------------------------------------------------------

def _listed(column: str, labels) -> Column:
    """Exact membership in a fixed list; NULL is not listed.  Pushed down to Parquet scans as IN."""
    return F.coalesce(F.col(column).isin(list(labels)), F.lit(False))


def _validations() -> list[tuple[str, Column]]:
    """(column, fails) in the order cleaning tests them."""
    checks = [(c, ~_listed(c, labels)) for c, labels in FIXED_LABELS.items()]
    checks.append(("passenger_count", F.col("passenger_count").isNull()))
    return checks


def failing_column() -> Column:
    """Name of the first column that fails validation, NULL for a valid record."""
    out = F.lit(None).cast("string")
    for name, fails in reversed(_validations()):
        out = F.when(fails, F.lit(name)).otherwise(out)
    return out


def failing_value() -> Column:
    """Raw text of the first failing column's value (NULL when that value is NULL)."""
    out = F.lit(None).cast("string")
    for name, fails in reversed(_validations()):
        out = F.when(fails, F.col(name).cast("string")).otherwise(out)
    return out


def is_valid() -> Column:
    """Filter condition for records cleaning keeps (NULL for a NULL label, so use it in ``where``).

    Plain ``IN`` lists, so Parquet scans get them as pushed filters.
    """
    cond = F.col("passenger_count").isNotNull()
    for column, labels in FIXED_LABELS.items():
        cond = cond & F.col(column).isin(list(labels))
    return cond


def valid_flag() -> Column:
    """True or false (never NULL) for whether cleaning keeps the record."""
    return F.coalesce(is_valid(), F.lit(False))


# --- building blocks ----------------------------------------------------------

def traffic_records(raw: DataFrame) -> DataFrame:
    """One row per record: redelivered copies share a row_id and are identical.

    Select the needed columns first: de-duplication groups on every column it
    is given, so columns are not pruned through it.
    """
    return dedupe(raw, [KEY], shuffle_first=True)


def valid_traffic(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The records cleaning keeps, each row_id once, with the requested raw columns.

    Validity depends on the row alone and copies are identical, so the filter
    and the projection run before the de-duplicating shuffle, which then only
    moves valid rows and needed columns.
    """
    cols = list(columns) if columns is not None else list(AIR_TRAFFIC.fieldNames())
    if KEY not in cols:
        cols = [KEY] + cols
    # Counting all rows takes no scan of a stored table; counting the valid ones would.
    return dedupe(raw.where(is_valid()).select(*cols), [KEY], shuffle_first=True, most_rows=raw.count())


def quarantine(records: DataFrame) -> DataFrame:
    """Records that fail validation: ``(row_id, column_name, bad_value)``."""
    return records.where(~valid_flag()).select(KEY, failing_column().alias("column_name"), failing_value().alias("bad_value"))


def airline_codebook(raw: DataFrame) -> DataFrame:
    """Codes for every airline label (NULL included) by smallest row_id: ``(label, first_row_id, code)``."""
    return fit_codebook(raw, "operating_airline", KEY)


def traffic_codebooks(spark: SparkSession, airline_book: DataFrame) -> DataFrame:
    """All seven codebooks in one table ``(column_name, label, code)``."""
    books = airline_book.select(
        F.lit("operating_airline").alias("column_name"), "label", F.col("code").cast("bigint")
    )
    return books.unionByName(fixed_codebooks(spark, FIXED_LABELS))


def encode_valid(valid: DataFrame, airline_book: DataFrame) -> DataFrame:
    """Replace labels of valid records by codes; returns the clean columns in table order."""
    coded = encode_learned(valid, "operating_airline", airline_book)
    for column, labels in FIXED_LABELS.items():
        coded = coded.withColumn(column, list_position(column, labels))
    return coded.select(*CLEAN_COLUMNS)


def clean_table(raw: DataFrame) -> DataFrame:
    """The clean table as a lazy plan (nothing written)."""
    return encode_valid(valid_traffic(raw, CLEAN_COLUMNS), airline_codebook(raw))


def decode_clean(clean: DataFrame, codebooks: DataFrame) -> DataFrame:
    """Turn the seven coded columns of a clean table back into labels with the stored codebooks."""
    airline = codebooks.where(F.col("column_name") == "operating_airline").select("label", "code")
    out = decode(clean, "operating_airline", airline)
    for column in FIXED_LABELS:
        book = codebooks.where(F.col("column_name") == column).select("label", "code")
        out = decode(out, column, book)
    return out.select(*CLEAN_COLUMNS)


# --- the job -------------------------------------------------------------------

def run_cleaning(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Clean ``raw`` into tables under ``out_dir`` and return their paths.

    Writes ``records`` (de-duplicated raw), ``mismatch_audit``, ``codebooks``,
    ``quarantine`` and ``clean``; fails if the clean table is not all integer
    and complete.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("records", "mismatch_audit", "codebooks", "quarantine", "clean")}
    raw = raw.select(*AIR_TRAFFIC.fieldNames())
    with small_scan_tasks(spark):
        traffic_records(raw).write.parquet(paths["records"])
    records = spark.read.parquet(paths["records"])

    mismatch_counts(records, MISMATCH_PAIRS).write.parquet(paths["mismatch_audit"])

    book = airline_codebook(records)
    traffic_codebooks(spark, book).write.parquet(paths["codebooks"])
    stored = spark.read.parquet(paths["codebooks"])
    airline_book = stored.where(F.col("column_name") == "operating_airline").select("label", "code")

    quarantine(records).write.parquet(paths["quarantine"])
    encode_valid(records.where(is_valid()), airline_book).write.parquet(paths["clean"])

    assert_integer_and_complete(spark.read.parquet(paths["clean"]))
    return paths


# --- queries -------------------------------------------------------------------

def clean_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole cleaning job on ``air_traffic`` and return the written clean table."""
    paths = run_cleaning(spark, read_table(spark, base_dir, "air_traffic"), run_dir(spark, "clean_traffic"))
    return spark.read.parquet(paths["clean"])


CLEAN_TRAFFIC_SQL = f"WITH {sql.CLEAN_CTE} SELECT * FROM clean"


def dedupe_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record with all 17 raw columns."""
    return traffic_records(read_table(spark, base_dir, "air_traffic"))


DEDUPE_TRAFFIC_SQL = "SELECT DISTINCT * FROM air_traffic"


def quarantine_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the records cleaning sets aside, with the first failing column and value."""
    out = run_dir(spark, "quarantine_traffic")
    checked = [KEY, *FIXED_LABELS, "passenger_count"]
    records = traffic_records(read_table(spark, base_dir, "air_traffic").select(*checked))
    quarantine(records).write.parquet(out)
    return spark.read.parquet(out)


def _first_failure_sql() -> tuple[str, str]:
    name, value = "NULL", "NULL"
    checks = [(c, "NOT (" + sql._in_list(c, labels) + ") OR " + c + " IS NULL") for c, labels in FIXED_LABELS.items()]
    checks.append(("passenger_count", "passenger_count IS NULL"))
    name = "CASE " + " ".join(f"WHEN {cond} THEN '{c}'" for c, cond in checks) + " END"
    value = "CASE " + " ".join(f"WHEN {cond} THEN CAST({c} AS VARCHAR)" for c, cond in checks) + " END"
    return name, value


_NAME, _VALUE = _first_failure_sql()
QUARANTINE_TRAFFIC_SQL = (
    f"WITH {sql.RECORDS_CTE} SELECT row_id, column_name, bad_value FROM "
    f"(SELECT row_id, {_NAME} AS column_name, {_VALUE} AS bad_value FROM records) WHERE column_name IS NOT NULL"
)


def fit_airline_codebook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airline label codes in order of first appearance: ``(label, first_row_id, code)``."""
    return airline_codebook(read_table(spark, base_dir, "air_traffic"))


FIT_AIRLINE_CODEBOOK_SQL = f"WITH {sql.AIRLINE_BOOK_CTE} SELECT label, first_row_id, code FROM airline_book"


def traffic_codebooks_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build, write and return the seven codebooks as one table."""
    out = run_dir(spark, "traffic_codebooks")
    book = airline_codebook(read_table(spark, base_dir, "air_traffic"))
    traffic_codebooks(spark, book).write.parquet(out)
    return spark.read.parquet(out)


def _fixed_books_sql() -> str:
    parts = []
    for c, labels in FIXED_LABELS.items():
        values = ", ".join("('" + c + "', '" + x.replace("'", "''") + "', " + str(i) + ")" for i, x in enumerate(labels))
        parts.append(values)
    return ", ".join(parts)


TRAFFIC_CODEBOOKS_SQL = (
    f"WITH {sql.AIRLINE_BOOK_CTE} "
    "SELECT 'operating_airline' AS column_name, label, code FROM airline_book "
    "UNION ALL SELECT column_name, label, CAST(code AS BIGINT) FROM (VALUES "
    f"{_fixed_books_sql()}) AS t(column_name, label, code)"
)


def drop_redundant_columns(
    spark: SparkSession, base_dir: str, cols: Sequence[str] = REDUNDANT_COLUMNS
) -> DataFrame:
    """Every raw row with the redundant columns removed; an unknown column name fails."""
    return drop_columns(read_table(spark, base_dir, "air_traffic"), cols)


DROP_REDUNDANT_COLUMNS_SQL = (
    "SELECT row_id, activity_period, operating_airline, geo_summary, geo_region, price_category_code, "
    "terminal, boarding_area, passenger_count, year, month FROM air_traffic"
)


def null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs per column of the raw records (stage 'raw') and of the clean table (stage 'clean')."""
    from paxflow.operators.quality import null_counts

    raw = read_table(spark, base_dir, "air_traffic")
    return null_counts(traffic_records(raw), "raw").unionByName(null_counts(clean_table(raw), "clean"))


def _null_audit_sql() -> str:
    raw_cols = AIR_TRAFFIC.fieldNames()
    raw = " UNION ALL ".join(
        f"SELECT 'raw' AS stage, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS nulls FROM records"
        for c in raw_cols
    )
    clean = " UNION ALL ".join(
        f"SELECT 'clean', '{c}', CAST(count(*) AS BIGINT), CAST(count(*) - count({c}) AS BIGINT) FROM clean"
        for c in CLEAN_COLUMNS
    )
    return f"WITH {sql.CLEAN_CTE} {raw} UNION ALL {clean}"


NULL_AUDIT_SQL = _null_audit_sql()


def mismatch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often passenger counts and airline names disagree with their near-duplicate columns."""
    paired = [KEY, *[c for pair in MISMATCH_PAIRS for c in pair]]
    records = traffic_records(read_table(spark, base_dir, "air_traffic").select(*paired))
    return mismatch_counts(records, MISMATCH_PAIRS)


MISMATCH_AUDIT_SQL = (
    f"WITH {sql.RECORDS_CTE}, t AS (SELECT CAST(count(*) AS BIGINT) AS rows, "
    "CAST(sum(CASE WHEN passenger_count = adjusted_passenger_count THEN 0 ELSE 1 END) AS BIGINT) AS d0, "
    "CAST(sum(CASE WHEN operating_airline = published_airline THEN 0 ELSE 1 END) AS BIGINT) AS d1 FROM records) "
    "SELECT 'passenger_count' AS column_a, 'adjusted_passenger_count' AS column_b, rows, d0 AS differing, "
    "d0 / rows AS rate FROM t UNION ALL "
    "SELECT 'operating_airline', 'published_airline', rows, d1, d1 / rows FROM t"
)


def schema_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean column's type and whether it is an integer type."""
    from paxflow.operators.quality import schema_report

    return schema_report(spark, clean_table(read_table(spark, base_dir, "air_traffic")))


def distinct_category_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct label of each category column with its record count and list membership."""
    from paxflow.operators.encoding import distinct_values

    records = traffic_records(read_table(spark, base_dir, "air_traffic").select(KEY, *CODED_COLUMNS))
    return distinct_values(records, CODED_COLUMNS, FIXED_LABELS)


DISTINCT_CATEGORY_VALUES_SQL = f"WITH {sql.RECORDS_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS label, CAST(count(*) AS BIGINT) AS rows, "
    + (f"coalesce({sql._in_list(c, FIXED_LABELS[c])}, false)" if c in FIXED_LABELS else "false")
    + f" AS listed FROM records GROUP BY {c}"
    for c in CODED_COLUMNS
)


def preview_rows(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` records in arrival (row_id) order, all columns."""
    from paxflow.operators.relational import preview

    return preview(read_table(spark, base_dir, "air_traffic"), n, KEY)


PREVIEW_ROWS_SQL = "SELECT DISTINCT * FROM air_traffic ORDER BY row_id LIMIT 20"


def rows_for_airline(spark: SparkSession, base_dir: str, airline: str = "Coastal Meridian Airlines") -> DataFrame:
    """Clean rows of one airline, chosen by its exact label through the airline codebook."""
    raw = read_table(spark, base_dir, "air_traffic")
    book = airline_codebook(raw)
    from paxflow.operators.relational import filter_equals

    wanted = raw.where(F.col("operating_airline").eqNullSafe(F.lit(airline)))
    clean = encode_valid(valid_traffic(wanted, CLEAN_COLUMNS), book)
    return filter_equals(clean, "operating_airline", airline, book.select("label", "code"))


ROWS_FOR_AIRLINE_SQL = (
    f"WITH {sql.CLEAN_CTE} SELECT c.* FROM clean c "
    "WHERE c.operating_airline IN (SELECT code FROM airline_book WHERE label = 'Coastal Meridian Airlines')"
)


def codebook_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the codebooks, restore each by column name and check that decoding inverts encoding."""
    from paxflow.sources.codebooks import load_codebook, save_codebooks

    out = run_dir(spark, "codebook_round_trip")
    book = airline_codebook(read_table(spark, base_dir, "air_traffic"))
    save_codebooks(traffic_codebooks(spark, book), out)
    restored = None
    for column in CODED_COLUMNS:
        one = load_codebook(spark, out, column)
        checked = decode(one.withColumn("_probe", F.col("code")), "_probe", one.select("label", "code"), "decoded")
        part = checked.select(F.lit(column).alias("column_name"), "label", "code", "decoded")
        restored = part if restored is None else restored.unionByName(part)
    return restored


CODEBOOK_ROUND_TRIP_SQL = f"SELECT column_name, label, code, label AS decoded FROM ({TRAFFIC_CODEBOOKS_SQL})"


def decode_clean_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows with every code turned back into its label through the stored codebooks."""
    out = run_dir(spark, "decode_clean_traffic")
    raw = read_table(spark, base_dir, "air_traffic")
    book = airline_codebook(raw)
    traffic_codebooks(spark, book).write.parquet(out)
    return decode_clean(encode_valid(valid_traffic(raw, CLEAN_COLUMNS), book), spark.read.parquet(out))


DECODE_CLEAN_TRAFFIC_SQL = (
    f"WITH {sql.VALID_CTE} SELECT row_id, activity_period, operating_airline, geo_summary, geo_region, "
    "price_category_code, terminal, boarding_area, passenger_count, year, month FROM valid"
)


SCHEMA_REPORT_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{c}', 'bigint', true)" for c in CLEAN_COLUMNS
) + ") AS t(column_name, data_type, is_integer)"
