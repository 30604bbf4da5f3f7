"""Detail audits of the raw traffic records, each record counted once.

They explain the aggregate audits of cleaning: which airline pairs disagree,
which passenger counts were adjusted, which records carry a year or month
that contradicts their reporting period, and which airline labels differ
only in case or surrounding spaces (and so receive separate codes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.functions.columns import differs, normal_form
from paxflow.functions.labels import MONTH
from paxflow.plans import traffic_sql as sql
from paxflow.plans.cleaning import traffic_records
from paxflow.sources.tables import read_table


def _records(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return traffic_records(read_table(spark, base_dir, "air_traffic").select("row_id", *cols))


def period_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose year or month name disagrees with their yyyyMM period: problem 'year', 'month' or 'both'."""
    records = _records(spark, base_dir, "activity_period", "year", "month")
    names = F.array(*[F.lit(m) for m in MONTH])
    number = (F.col("activity_period") % 100).cast("int")
    expected = F.when((number >= 1) & (number <= 12), F.element_at(names, number))
    bad_year = differs("year", (F.col("activity_period") / 100).cast("bigint"))
    bad_month = differs("month", expected)
    problem = (
        F.when(bad_year & bad_month, F.lit("both"))
        .when(bad_year, F.lit("year"))
        .when(bad_month, F.lit("month"))
    )
    return records.select("row_id", "activity_period", "year", "month", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


_MONTH_LIST = ", ".join("'" + m + "'" for m in MONTH)
PERIOD_CONSISTENCY_CHECK_SQL = (
    f"WITH {sql.RECORDS_CTE}, t AS (SELECT row_id, activity_period, year, month, "
    "NOT coalesce(year = activity_period // 100, false) AS bad_year, "
    f"NOT coalesce(month = [{_MONTH_LIST}][CAST(activity_period % 100 AS INT)], false) AS bad_month FROM records) "
    "SELECT row_id, activity_period, year, month, CASE WHEN bad_year AND bad_month THEN 'both' WHEN bad_year THEN 'year' ELSE 'month' END AS problem "
    "FROM t WHERE bad_year OR bad_month"
)


def codeshare_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operating/publishing airline pairs that differ, with their record counts (NULL kept as a value)."""
    records = _records(spark, base_dir, "operating_airline", "published_airline")
    return (
        records.where(differs("operating_airline", "published_airline"))
        .groupBy("operating_airline", "published_airline")
        .agg(F.count(F.lit(1)).alias("records"))
    )


CODESHARE_PAIRS_SQL = (
    f"WITH {sql.RECORDS_CTE} SELECT operating_airline, published_airline, CAST(count(*) AS BIGINT) AS records "
    "FROM records WHERE NOT coalesce(operating_airline = published_airline, false) GROUP BY 1, 2"
)


def adjusted_count_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose adjusted passenger count differs from the plain one, with both activity types."""
    records = _records(
        spark, base_dir, "activity_type_code", "adjusted_activity_type_code", "passenger_count", "adjusted_passenger_count"
    )
    return records.where(differs("passenger_count", "adjusted_passenger_count"))


ADJUSTED_COUNT_DIFFERENCES_SQL = (
    f"WITH {sql.RECORDS_CTE} SELECT row_id, activity_type_code, adjusted_activity_type_code, passenger_count, "
    "adjusted_passenger_count FROM records WHERE NOT coalesce(passenger_count = adjusted_passenger_count, false)"
)


def airline_label_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact airline labels whose normal form (trimmed, lower-cased) is shared with another exact label."""
    records = _records(spark, base_dir, "operating_airline").where(F.col("operating_airline").isNotNull())
    labels = records.groupBy(F.col("operating_airline").alias("label")).agg(F.count(F.lit(1)).alias("records"))
    named = labels.withColumn("normal_name", normal_form("label"))
    shared = named.groupBy("normal_name").agg(F.count(F.lit(1)).alias("_spellings")).where(F.col("_spellings") > 1)
    return named.join(shared.select("normal_name"), "normal_name", "left_semi").select("normal_name", "label", "records")


AIRLINE_LABEL_VARIANTS_SQL = (
    f"WITH {sql.RECORDS_CTE}, l AS (SELECT operating_airline AS label, CAST(count(*) AS BIGINT) AS records, "
    "lower(regexp_replace(operating_airline, '^\\s+|\\s+$', '', 'g')) AS normal_name FROM records "
    "WHERE operating_airline IS NOT NULL GROUP BY 1) "
    "SELECT normal_name, label, records FROM l WHERE normal_name IN "
    "(SELECT normal_name FROM l GROUP BY 1 HAVING count(*) > 1)"
)


def _month_index(period: F.Column) -> F.Column:
    return (period / 100).cast("bigint") * 12 + period % 100 - 1


def late_reported_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose period is older than the newest period already reported before them in row_id order.

    ``months_late`` counts calendar months between the record's period and
    that newest earlier period.
    """
    from paxflow.operators.ordered import running_max_before

    records = _records(spark, base_dir, "activity_period").withColumn("_month", _month_index(F.col("activity_period")))
    seen = running_max_before(records, "row_id", "_month", "_newest")
    late = seen.where(F.col("_month") < F.col("_newest"))
    newest = (F.floor(F.col("_newest") / 12) * 100 + F.col("_newest") % 12 + 1).cast("bigint")
    return late.select(
        "row_id", "activity_period", newest.alias("newest_period_before"),
        (F.col("_newest") - F.col("_month")).cast("bigint").alias("months_late"),
    )


LATE_REPORTED_RECORDS_SQL = (
    f"WITH {sql.RECORDS_CTE}, m AS (SELECT row_id, activity_period, "
    "(activity_period // 100) * 12 + activity_period % 100 - 1 AS mi FROM records), "
    "s AS (SELECT *, max(mi) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nb FROM m) "
    "SELECT row_id, activity_period, CAST((nb // 12) * 100 + nb % 12 + 1 AS BIGINT) AS newest_period_before, "
    "CAST(nb - mi AS BIGINT) AS months_late FROM s WHERE mi < nb"
)
