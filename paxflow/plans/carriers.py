"""One reference row per carrier, whatever spellings the traffic records use for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.functions.columns import normal_form
from paxflow.plans import traffic_sql as sql
from paxflow.plans.cleaning import traffic_records
from paxflow.session import stored
from paxflow.sources.tables import read_table

ROLES = ("operating", "published")


def carrier_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each carrier's usual spelling and IATA code, how often records mention it, and its active months.

    A record mentions the airline that flew and the one that sold the ticket.
    Spellings that differ only in case or surrounding white space are one carrier.
    """
    raw = read_table(spark, base_dir, "air_traffic")
    columns = [c for role in ROLES for c in (f"{role}_airline", f"{role}_airline_iata_code")]
    records = traffic_records(raw.select("row_id", "activity_period", *columns))
    mentions = records.select(
        "activity_period",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(role).alias("role"),
                        F.col(f"{role}_airline").alias("name"),
                        F.col(f"{role}_airline_iata_code").alias("code"),
                    )
                    for role in ROLES
                ]
            )
        ).alias("m"),
    ).where("m.name is not null")
    operated = F.col("m.role") == "operating"
    # One row per exact spelling and code, however many records there are.
    spellings = stored(
        mentions.groupBy("m.name", "m.code")
        .agg(
            F.count_if(operated).alias("operated"),
            F.count_if(~operated).alias("published"),
            F.min(F.when(operated, F.col("activity_period"))).alias("first_period"),
            F.max(F.when(operated, F.col("activity_period"))).alias("last_period"),
        )
        .withColumn("carrier", normal_form("name"))
    )

    def usual(column: str) -> DataFrame:
        counted = spellings.where(F.col(column).isNotNull()).groupBy("carrier", column)
        counted = counted.agg(F.sum(F.col("operated") + F.col("published")).alias("mentions"))
        return counted.groupBy("carrier").agg(F.min_by(column, F.struct(-F.col("mentions"), column)).alias(f"usual_{column}"))

    totals = spellings.groupBy("carrier").agg(
        F.sum("operated").alias("operated"),
        F.sum("published").alias("published"),
        F.min("first_period").alias("first_period"),
        F.max("last_period").alias("last_period"),
    )
    return totals.join(usual("name"), "carrier").join(usual("code"), "carrier", "left").select(
        F.col("usual_name").alias("name"), F.col("usual_code").alias("iata_code"),
        "operated", "published", "first_period", "last_period",
    )


CARRIER_DIRECTORY_SQL = (
    f"WITH {sql.RECORDS_CTE}, m AS ("
    "SELECT operating_airline AS name, operating_airline_iata_code AS code, 1 AS o, activity_period AS p FROM records "
    "UNION ALL SELECT published_airline, published_airline_iata_code, 0, NULL FROM records), "
    "k AS (SELECT *, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS carrier FROM m WHERE name IS NOT NULL), "
    "n AS (SELECT carrier, name, row_number() OVER (PARTITION BY carrier ORDER BY count(*) DESC, name) AS place "
    "FROM k GROUP BY carrier, name), "
    "c AS (SELECT carrier, code, row_number() OVER (PARTITION BY carrier ORDER BY count(*) DESC, code) AS place "
    "FROM k WHERE code IS NOT NULL GROUP BY carrier, code) "
    "SELECT any_value(n.name) AS name, any_value(c.code) AS iata_code, CAST(sum(o) AS BIGINT) AS operated, "
    "CAST(sum(1 - o) AS BIGINT) AS published, min(p) AS first_period, max(p) AS last_period "
    "FROM k JOIN n ON n.carrier = k.carrier AND n.place = 1 LEFT JOIN c ON c.carrier = k.carrier AND c.place = 1 "
    "GROUP BY k.carrier"
)
