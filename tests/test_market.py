"""Settlement against a sequential model of the marketplace rule, and holding alerts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from paxflow.operators.market import (
    available_listings,
    latest_quotes,
    settle_purchases,
    threshold_alerts,
    value_holdings,
)

LISTING_SCHEMA = "listing_id long, title string, description string, price double, seller_id long, created_at timestamp"
REQUEST_SCHEMA = "request_id long, listing_id long, buyer_id long, requested_at timestamp"
T0 = dt.datetime(2026, 1, 1)


def _listings(spark, rows):
    return spark.createDataFrame([(i, f"t{i}", None, 10.0 * i, s, T0) for i, s in rows], LISTING_SCHEMA)


def _requests(spark, rows):
    return spark.createDataFrame([(r, l, b, T0) for r, l, b in rows], REQUEST_SCHEMA)


def sequential(listings, requests):
    """One call at a time, in request order: the marketplace rule as written for single purchases."""
    sellers = dict(listings)
    sold = set()
    out = {}
    for rid, lid, buyer in sorted(set(requests)):
        if buyer is None or (lid in sellers and sellers[lid] is None):
            out[rid] = "invalid"
        elif lid not in sellers:
            out[rid] = "not_found"
        elif lid in sold:
            out[rid] = "already_sold"
        elif buyer == sellers[lid]:
            out[rid] = "own_listing"
        else:
            sold.add(lid)
            out[rid] = "accepted"
    return out


def test_settlement_hand_case(spark):
    listings = _listings(spark, [(1, 1)])
    requests = _requests(spark, [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, 1), (5, 99, 2)])
    got = {r["request_id"]: r["status"] for r in settle_purchases(requests, listings).collect()}
    assert got == {1: "own_listing", 2: "accepted", 3: "already_sold", 4: "already_sold", 5: "not_found"}


def test_settlement_agrees_with_sequential_model(spark):
    rng = random.Random(7)
    listing_rows = [(i, rng.choice([1, 2, 3, None])) for i in range(1, 30)]
    request_rows = [(r, rng.randint(1, 35), rng.choice([1, 2, 3, 4, None])) for r in range(1, 400)]
    request_rows += request_rows[:20]  # copies of earlier calls
    listings = _listings(spark, listing_rows)
    requests = _requests(spark, request_rows).repartition(5)
    got = {r["request_id"]: r["status"] for r in settle_purchases(requests, listings).collect()}
    assert got == sequential(listing_rows, request_rows)
    settled = settle_purchases(requests, listings)
    left = available_listings(listings, settled).count()
    assert left + settled.where(F.col("accepted")).count() == len(listing_rows)


def test_latest_quote_ties_and_alert_boundary(spark):
    ticks = spark.createDataFrame(
        [
            (1, "BTC/EUR", T0, 50000.0, T0),
            (3, "BTC/EUR", T0 + dt.timedelta(hours=1), 60000.0, T0),
            (2, "BTC/EUR", T0 + dt.timedelta(hours=1), 59999.0, T0),
            (4, "BTC/EUR", T0 + dt.timedelta(hours=2), None, T0),
            (5, "ETH/EUR", T0, 59999.0, T0),
        ],
        "tick_id long, symbol string, ts timestamp, last_price double, received_at timestamp",
    )
    quotes = {r["symbol"]: (r["tick_id"], r["last_price"]) for r in latest_quotes(ticks).collect()}
    assert quotes == {"BTC/EUR": (3, 60000.0), "ETH/EUR": (5, 59999.0)}
    holdings = spark.createDataFrame(
        [(1, "BTC/EUR", 0.5), (2, "ETH/EUR", 0.5), (3, "btc/eur", 0.5), (4, None, 0.5), (5, "ETH/EUR", 0.0), (6, "ETH/EUR", None)],
        "holder_id long, symbol string, amount double",
    )
    alerts = threshold_alerts(value_holdings(holdings, latest_quotes(ticks)), 30000.0)
    assert sorted(r["holder_id"] for r in alerts.collect()) == [2, 5]


def test_requests_for_a_popular_listing_are_split(spark):
    """Four of five made-up requests name one listing; the join with the winners divides them between tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        listings = spark.range(1, 1000).select(F.col("id").alias("listing_id"), (F.col("id") * 7).alias("seller_id"))
        requests = spark.range(1, 200_000).select(
            F.col("id").alias("request_id"),
            F.when(F.col("id") % 5 > 0, 1).otherwise(F.col("id") % 1200).alias("listing_id"),
            (F.col("id") % 50).alias("buyer_id"),
        )
        settled = settle_purchases(requests.repartition(8), listings)
        assert settled.where("accepted").groupBy("listing_id").count().where("count > 1").count() == 0
        settled.collect()
        assert "skew=true" in settled._jdf.queryExecution().executedPlan().toString()
        winner = settled.where("accepted and listing_id = 1").first()
        assert winner["request_id"] == 1
    finally:
        for k, v in old.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
