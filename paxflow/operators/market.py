"""Marketplace settlement and quote valuation as table operators.

Purchase requests are settled together rather than one call at a time: the
earliest eligible request on a listing wins, later ones find it sold.  Quotes
are reduced to the latest price per symbol, and holdings are valued at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.operators.joins import broadcast_if_small
from paxflow.operators.relational import dedupe
from paxflow.session import stored

STATUSES = ("not_found", "accepted", "already_sold", "own_listing", "invalid")


def lookup_listings(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Each request with the listing it names, or ``found = false`` and NULL listing columns.

    Listing ids are unique, so this is a left equi-join; Spark broadcasts the
    listing side when its estimated size allows, and otherwise adaptive
    execution splits the partitions of heavily requested listings.
    """
    found = listings.select("listing_id", "title", "price", "seller_id", F.lit(True).alias("_found"))
    joined = requests.join(found, "listing_id", "left")
    return joined.withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_found")


def settle_purchases(requests: DataFrame, listings: DataFrame, sold: DataFrame | None = None) -> DataFrame:
    """Decide every purchase request: ``(request_id, listing_id, buyer_id, status, accepted)``.

    Each request_id counts once.  A request with a NULL buyer, or naming a
    listing whose seller is NULL, is an input error and gets status
    ``invalid``.  Otherwise, in this order: ``not_found`` when no listing has
    its id; ``accepted`` for the smallest request_id on the listing whose buyer
    is not the seller; ``already_sold`` for requests after that winner; else
    ``own_listing``.  All listings count as created before all requests.
    Listings in ``sold`` (``listing_id``) went before any of these requests.

    Requests meet their listing first, and the result is stored.  The winners
    come from it by a minimum that aggregates partially before the shuffle.  Both
    joins start from stored rows and end in a write or a result, so Spark may
    split the requests for a popular listing between tasks in either.
    """
    reqs = dedupe(requests.select("request_id", "listing_id", "buyer_id"), ["request_id"])
    catalogue = listings.select("listing_id", "seller_id", F.lit(False).alias("gone"))
    if sold is not None:
        gone = sold.select("listing_id", F.lit(True).alias("_sold")).distinct()
        catalogue = catalogue.join(gone, "listing_id", "left").select("listing_id", "seller_id", F.coalesce("_sold", F.lit(False)).alias("gone"))
    found = F.col("gone").isNotNull()
    invalid = F.col("buyer_id").isNull() | (found & F.col("seller_id").isNull())
    first_look = (
        F.when(invalid, "invalid")
        .when(~found, "not_found")
        .when(F.col("gone"), "already_sold")
        .when(F.col("buyer_id") == F.col("seller_id"), "own_listing")
        .otherwise("eligible")
    )
    judged = stored(reqs.join(stored(catalogue), "listing_id", "left").select("request_id", "listing_id", "buyer_id", first_look.alias("look")))
    winners = stored(judged.where("look = 'eligible'").groupBy("listing_id").agg(F.min("request_id").alias("winner")))
    status = (
        F.when(F.col("look").isin("invalid", "not_found", "already_sold"), F.col("look"))
        .when(F.col("request_id") == F.col("winner"), "accepted")
        .when(F.col("request_id") > F.col("winner"), "already_sold")
        .otherwise("own_listing")
    )
    return judged.join(winners, "listing_id", "left").select(
        "request_id", "listing_id", "buyer_id", status.alias("status"), (status == "accepted").alias("accepted")
    )


def valid_outcomes(settled: DataFrame) -> DataFrame:
    return settled.where(F.col("status") != F.lit("invalid"))


def available_listings(listings: DataFrame, settled: DataFrame) -> DataFrame:
    """Listings without an accepted request (anti-join), columns unchanged."""
    sold = settled.where(F.col("accepted")).select("listing_id")
    return listings.join(sold, "listing_id", "left_anti")


def latest_quotes(ticks: DataFrame) -> DataFrame:
    """Last known price per symbol: the priced tick with the greatest ts, then greatest tick_id.

    A grouped maximum of ``(ts, tick_id, last_price)``: repeated ticks change
    nothing, arrival order does not matter, and partial aggregation keeps the
    busiest symbol from landing whole on one task.  Returns
    ``(symbol, ts, tick_id, last_price)``.
    """
    priced = ticks.where(F.col("last_price").isNotNull())
    best = priced.groupBy("symbol").agg(F.max(F.struct("ts", "tick_id", "last_price")).alias("q"))
    return best.select("symbol", "q.ts", "q.tick_id", "q.last_price")


def value_holdings(holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Holdings with their symbol's latest price and ``value = amount * last_price``.

    Symbols match exactly; a NULL symbol matches nothing.  The quote table has
    one row per symbol, so the join keeps one row per holding; it is
    broadcast once its size is checked, so a symbol held by a large share of
    all holders does not become one oversized join partition.
    """
    prices = broadcast_if_small(quotes.select("symbol", "last_price"))
    joined = holdings.join(prices, "symbol", "left")
    return joined.select(
        "holder_id", "symbol", "amount", "last_price", (F.col("amount") * F.col("last_price")).alias("value")
    )


def threshold_alerts(valued: DataFrame, threshold: float = 30000.0) -> DataFrame:
    """Holdings whose value is strictly below ``threshold`` (no value, no alert)."""
    return valued.where(F.col("value") < F.lit(float(threshold)))
