"""Monthly passenger forecasts per airline, with the last known year as a test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.plans.cleaning import valid_traffic
from paxflow.session import stored
from paxflow.sources.tables import read_table

AIRLINE = "operating_airline"
YEAR = 12


def _month_number(period: str) -> Column:
    """Months since year 0 of a yyyyMM period."""
    return F.expr(f"{period} div 100 * 12 + {period} % 100 - 1")


def _passengers(month: Column) -> Column:
    """An airline's passengers in a month, 0 without records."""
    return F.coalesce(F.try_element_at("history", month), F.lit(0)).cast("double")


def _mean(months: list[Column]) -> Column:
    return sum((_passengers(m) for m in months), F.lit(0.0)) / len(months)


def _methods(last: int) -> dict[str, Column]:
    """Forecasts for ``month`` from the months up to ``last``, at most a year before it."""
    month = F.col("month")
    level = _mean([F.lit(last - i) for i in range(YEAR)])
    before = _mean([F.lit(last - i) for i in range(YEAR, 2 * YEAR)])
    season = _mean([month - YEAR, month - 2 * YEAR])
    return {
        "same month a year earlier": _passengers(month - YEAR),
        "same month of two years": season,
        "same month of three years": _mean([month - YEAR * i for i in (1, 2, 3)]),
        "mean of the last year": level,
        "mean of the last two years": (level + before) / 2,
        "season and level": (season + level) / 2,
    }


def _forecasts(history: DataFrame, last: int) -> DataFrame:
    """Every method's forecasts for the year after month ``last``."""
    months = history.withColumn("month", F.explode(F.sequence(F.lit(last + 1), F.lit(last + YEAR))))
    return months.select("*", *[value.alias(name) for name, value in _methods(last).items()])


def _best_method(history: DataFrame, last: int) -> str:
    """The method with the smallest absolute errors over the year that ends with month ``last``."""
    past = _forecasts(history, last - YEAR)
    errors = past.agg(*[F.sum(F.abs(F.col(m) - _passengers(F.col("month")))).alias(m) for m in _methods(last)]).first()
    return min(errors.asDict(), key=lambda m: errors[m] or 0.0)


def forecast_passengers(valid: DataFrame) -> DataFrame:
    """``operating_airline, activity_period, actual, forecast`` for the last known year and the one after it.

    Each year is forecast from the months before it only, by the method that did
    best on the year before.  ``actual`` is NULL in the coming year.  Airlines
    that first appear within the last known year are left out.
    """
    monthly = stored(
        valid.groupBy(AIRLINE, _month_number("activity_period").alias("month")).agg(F.sum("passenger_count").alias("passengers"))
    )
    end = monthly.agg(F.max("month")).first()[0]
    if end is None:
        end = 0
    # At most one entry per month of the reporting span.
    history = monthly.groupBy(AIRLINE).agg(
        F.map_from_entries(F.collect_list(F.struct("month", "passengers"))).alias("history"), F.min("month").alias("first")
    )
    history = stored(history.where(F.col("first") <= end - YEAR))
    # What is known before the test year decides how it is forecast.
    parts = []
    for last, actual in ((end - YEAR, _passengers(F.col("month")).cast("bigint")), (end, F.lit(None).cast("bigint"))):
        forecast = _forecasts(history, last).withColumn("forecast", F.col(_best_method(history, last)))
        period = F.expr("month div 12 * 100 + month % 12 + 1").cast("bigint")
        parts.append(forecast.select(AIRLINE, period.alias("activity_period"), actual.alias("actual"), "forecast"))
    return parts[0].unionByName(parts[1])


def passenger_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each airline's passengers per month: the last known year against its forecast, and the coming year."""
    raw = read_table(spark, base_dir, "air_traffic")
    return forecast_passengers(valid_traffic(raw, [AIRLINE, "activity_period", "passenger_count"]))
