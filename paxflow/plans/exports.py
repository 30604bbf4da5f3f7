"""CSV exports and imports: listings, the clean traffic table, and the raw traffic export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from paxflow.plans.cleaning import CLEAN_COLUMNS, run_cleaning
from paxflow.session import run_dir
from paxflow.sources.csv import ingest_raw_export, read_csv, write_csv
from paxflow.sources.tables import AIR_TRAFFIC, LISTINGS, read_table

CLEAN_SCHEMA = StructType([StructField(c, LongType(), True) for c in CLEAN_COLUMNS])


def listings_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export listings to headered CSV and return them read back with the same schema."""
    out = run_dir(spark, "listings_csv")
    write_csv(read_table(spark, base_dir, "listings"), out)
    return read_csv(spark, out, LISTINGS)


def clean_traffic_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean table as one headered CSV file and return it read back as integers.

    The clean table is written in parallel as Parquet first; only the final
    CSV serialisation runs in one task, as a single output file requires.
    """
    out = run_dir(spark, "clean_traffic_csv")
    paths = run_cleaning(spark, read_table(spark, base_dir, "air_traffic"), f"{out}/tables")
    write_csv(spark.read.parquet(paths["clean"]), f"{out}/csv", single_file=True)
    return read_csv(spark, f"{out}/csv", CLEAN_SCHEMA)


def ingest_traffic_export(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Read a raw traffic export (title-cased headers) into the raw table and store it as Parquet.

    Fails if any file's header is missing or differs from the expected names.
    """
    return ingest_raw_export(spark, path, AIR_TRAFFIC, f"{out_dir}/air_traffic")


LISTINGS_CSV_ROUND_TRIP_SQL = "SELECT * FROM listings"
