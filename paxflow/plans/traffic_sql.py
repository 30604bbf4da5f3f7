"""SQL building blocks for the traffic queries' expected-result SQL (DuckDB dialect).

The expected-result SQL states each query's result independently of the Spark code;
tests run it on DuckDB over the same Parquet tables and compare.
"""

from paxflow.functions.labels import FIXED_LABELS


def _in_list(column: str, labels) -> str:
    quoted = ", ".join("'" + x.replace("'", "''") + "'" for x in labels)
    return f"{column} IN ({quoted})"


def _position(column: str, labels) -> str:
    quoted = ", ".join("'" + x.replace("'", "''") + "'" for x in labels)
    return f"CAST(list_position([{quoted}], {column}) - 1 AS BIGINT)"


VALID_CONDITION = " AND ".join(
    [_in_list(c, labels) for c, labels in FIXED_LABELS.items()] + ["passenger_count IS NOT NULL"]
)

# One row per record (copies are identical), then only rows cleaning keeps.
RECORDS_CTE = "records AS (SELECT DISTINCT * FROM air_traffic)"
VALID_CTE = f"{RECORDS_CTE}, valid AS (SELECT * FROM records WHERE {VALID_CONDITION})"

AIRLINE_BOOK_CTE = (
    "airline_book AS (SELECT label, first_row_id, CAST(row_number() OVER (ORDER BY first_row_id) - 1 AS BIGINT) AS code "
    "FROM (SELECT operating_airline AS label, min(row_id) AS first_row_id FROM air_traffic GROUP BY operating_airline))"
)

FIXED_CODES = ", ".join(f"{_position(c, labels)} AS {c}" for c, labels in FIXED_LABELS.items())

CLEAN_CTE = (
    f"{VALID_CTE}, {AIRLINE_BOOK_CTE}, clean AS ("
    "SELECT v.row_id, v.activity_period, b.code AS operating_airline, "
    f"{', '.join(_position('v.' + c, labels) + ' AS ' + c for c, labels in FIXED_LABELS.items() if c != 'month')}, "
    "v.passenger_count, v.year, "
    f"{_position('v.month', FIXED_LABELS['month'])} AS month "
    "FROM valid v JOIN airline_book b ON v.operating_airline IS NOT DISTINCT FROM b.label)"
)
