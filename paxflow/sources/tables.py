"""Explicit schemas of the raw tables and readers that apply them.

A schema is stated rather than inferred, so a file with a changed column type
fails at the scan instead of producing silently different results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


AIR_TRAFFIC = _schema(
    ("row_id", LongType()),
    ("activity_period", LongType()),
    ("operating_airline", StringType()),
    ("operating_airline_iata_code", StringType()),
    ("published_airline", StringType()),
    ("published_airline_iata_code", StringType()),
    ("geo_summary", StringType()),
    ("geo_region", StringType()),
    ("activity_type_code", StringType()),
    ("price_category_code", StringType()),
    ("terminal", StringType()),
    ("boarding_area", StringType()),
    ("passenger_count", LongType()),
    ("adjusted_activity_type_code", StringType()),
    ("adjusted_passenger_count", LongType()),
    ("year", LongType()),
    ("month", StringType()),
)

FLIGHT_CAPACITY = _schema(
    ("row_id", LongType()),
    ("flights", LongType()),
    ("seats", LongType()),
)

MARKET_USERS = _schema(
    ("user_id", LongType()),
    ("username", StringType()),
    ("registered_at", TimestampType()),
)

LISTINGS = _schema(
    ("listing_id", LongType()),
    ("title", StringType()),
    ("description", StringType()),
    ("price", DoubleType()),
    ("seller_id", LongType()),
    ("created_at", TimestampType()),
)

PURCHASE_REQUESTS = _schema(
    ("request_id", LongType()),
    ("listing_id", LongType()),
    ("buyer_id", LongType()),
    ("requested_at", TimestampType()),
)

TICKS = _schema(
    ("tick_id", LongType()),
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("last_price", DoubleType()),
    ("received_at", TimestampType()),
)

HOLDINGS = _schema(
    ("holder_id", LongType()),
    ("symbol", StringType()),
    ("amount", DoubleType()),
)

SCHEMAS = {
    "air_traffic": AIR_TRAFFIC,
    "flight_capacity": FLIGHT_CAPACITY,
    "market_users": MARKET_USERS,
    "listings": LISTINGS,
    "purchase_requests": PURCHASE_REQUESTS,
    "ticks": TICKS,
    "holdings": HOLDINGS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
