"""Findings of the traffic study, taken from a clean table and codebooks that an earlier run stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.operators.encoding import decode
from paxflow.operators.stats import correlation_matrix, group_extremes
from paxflow.plans import traffic_sql as sql
from paxflow.plans.cleaning import run_cleaning
from paxflow.session import run_dir, stored
from paxflow.sources.tables import read_table

AIRLINE = "operating_airline"
CORRELATED = (
    ("activity_period", "year"),
    (AIRLINE, "geo_summary"),
    ("geo_summary", "geo_region"),
    ("passenger_count", "geo_summary"),
)


def traffic_findings(clean: DataFrame, codebooks: DataFrame) -> DataFrame:
    """``finding, subject, value``: airlines with extreme passenger numbers, and correlations of clean columns.

    ``clean`` and ``codebooks`` are tables that cleaning wrote; the raw records
    are not needed.  Ties go to the label that sorts first, NULL last.
    """
    per_airline = clean.groupBy(AIRLINE).agg(
        F.count("*").alias("rows"),
        F.avg("passenger_count").alias("mean"),
        F.stddev_samp("passenger_count").alias("deviation"),
        F.avg("price_category_code").alias("price"),
    )
    airline_book = codebooks.where(F.col("column_name") == AIRLINE)
    per_airline = stored(decode(per_airline, AIRLINE, airline_book))
    extremes = group_extremes(per_airline, AIRLINE, ["mean", "deviation"])
    extremes = extremes.select(
        F.concat_ws(" ", "extreme", "statistic").alias("finding"), F.col(AIRLINE).alias("subject"), "value"
    )
    details = extremes.where(F.col("finding").endswith("deviation")).join(
        per_airline, F.col("subject").eqNullSafe(per_airline[AIRLINE])
    )
    rows = details.select(F.concat("finding", F.lit(" rows")), "subject", F.col("rows").cast("double"))
    price = details.where("finding = 'lowest deviation'").select(F.concat("finding", F.lit(" price")), "subject", "price")
    pairs = F.concat_ws(", ", "col_x", "col_y")
    matrix = correlation_matrix(clean, sorted({c for pair in CORRELATED for c in pair}))
    wanted = matrix.where(pairs.isin([", ".join(pair) for pair in CORRELATED]))
    return extremes.union(rows).union(price).union(wanted.select(F.lit("correlation"), pairs, "r"))


def stored_traffic_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the traffic once, then take the study's findings from the stored tables alone."""
    paths = run_cleaning(spark, read_table(spark, base_dir, "air_traffic"), run_dir(spark, "stored_traffic_analysis"))
    return traffic_findings(spark.read.parquet(paths["clean"]), spark.read.parquet(paths["codebooks"]))


def _extreme_sql(finding: str, value: str, order: str) -> str:
    return (
        f"(SELECT '{finding}' AS finding, label AS subject, CAST({value} AS DOUBLE) AS value FROM g "
        f"WHERE {order.split()[0]} IS NOT NULL ORDER BY {order}, label NULLS LAST LIMIT 1)"
    )


STORED_TRAFFIC_ANALYSIS_SQL = (
    f"WITH {sql.CLEAN_CTE}, g AS (SELECT b.label, count(*) AS n, avg(passenger_count) AS mean, "
    "stddev_samp(passenger_count) AS deviation, avg(price_category_code) AS price "
    "FROM clean c JOIN airline_book b ON b.code = c.operating_airline GROUP BY b.label) "
    + " UNION ALL ".join(
        [
            _extreme_sql("lowest mean", "mean", "mean ASC"),
            _extreme_sql("highest mean", "mean", "mean DESC"),
            _extreme_sql("lowest deviation", "deviation", "deviation ASC"),
            _extreme_sql("highest deviation", "deviation", "deviation DESC"),
            _extreme_sql("lowest deviation rows", "n", "deviation ASC"),
            _extreme_sql("highest deviation rows", "n", "deviation DESC"),
            _extreme_sql("lowest deviation price", "price", "deviation ASC"),
            *[f"SELECT 'correlation', '{x}, {y}', corr({x}, {y}) FROM clean" for x, y in CORRELATED],
        ]
    )
)
