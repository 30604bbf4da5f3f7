"""Forecasts rest on earlier months only and beat last year's figures."""

from pyspark.sql import functions as F

from paxflow.plans.cleaning import valid_traffic
from paxflow.plans.forecast import forecast_passengers
from paxflow.sources.tables import read_table


def _by_month(df):
    return {(r["operating_airline"], r["activity_period"]): r for r in df.collect()}


def test_forecasts_of_the_last_year_and_the_next(spark, small):
    columns = ["operating_airline", "activity_period", "passenger_count"]
    valid = valid_traffic(read_table(spark, small, "air_traffic"), columns)
    got = _by_month(forecast_passengers(valid))
    totals = {
        (r[0], r[1]): r[2] for r in valid.groupBy(*columns[:2]).agg(F.sum("passenger_count")).collect()
    }
    end = max(period for _, period in totals)
    known = {airline for airline, period in totals if period <= end - 100}
    assert {a for a, _ in got} == known and len(got) == 24 * len(known)
    test = {k: r for k, r in got.items() if k[1] <= end}
    assert len(test) == 12 * len(known) and all(r["actual"] == totals.get(k, 0) for k, r in test.items())
    assert all(r["actual"] is None for k, r in got.items() if k[1] > end)
    assert all(r["forecast"] >= 0 for r in got.values())
    error = sum(abs(r["forecast"] - r["actual"]) for r in test.values())
    assert error <= sum(abs(totals.get((a, p - 100), 0) - r["actual"]) for (a, p), r in test.items())
    # Other figures within the test year leave its forecasts as they were.
    changed = valid.withColumn("passenger_count", F.when(F.col("activity_period") > end - 100, 7).otherwise(F.col("passenger_count")))
    again = _by_month(forecast_passengers(changed))
    assert all(again[k]["forecast"] == r["forecast"] for k, r in test.items())
